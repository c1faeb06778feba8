-- uses: commission
-- The stored payout mart equals the commission rows.
SELECT * FROM commission
