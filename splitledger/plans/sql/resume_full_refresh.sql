-- uses: commission
-- The payout mart after a completed rerun equals the commission rows.
SELECT * FROM commission
