-- uses: invoice_detail
-- Recruiters connected through shared invoices, as connected components.
WITH RECURSIVE credits AS (
    SELECT DISTINCT form_response_pk, recruiter_name FROM invoice_detail
), nodes AS (
    SELECT recruiter_name AS node, count(*) AS invoices FROM credits GROUP BY recruiter_name
), edges AS (
    SELECT DISTINCT x.recruiter_name AS a, y.recruiter_name AS b FROM credits x JOIN credits y
      ON x.form_response_pk = y.form_response_pk AND x.recruiter_name <> y.recruiter_name
), reach(node, label) AS (
    SELECT node, node FROM nodes
    UNION
    SELECT e.b, r.label FROM reach r JOIN edges e ON e.a = r.node
), comp AS (
    SELECT node, min(label) AS component FROM reach GROUP BY node
)
SELECT n.node AS recruiter_name, c.component AS team_id,
       count(*) OVER (PARTITION BY c.component) AS team_size, n.invoices
FROM nodes n JOIN comp c ON n.node = c.node
