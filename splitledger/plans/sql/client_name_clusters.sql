-- Client spellings linked by normalization or a shared job order, closed transitively.
WITH RECURSIVE named AS (
    SELECT client_name, job_order_number FROM form_response WHERE client_name IS NOT NULL
), nodes AS (
    SELECT client_name AS node, count(*) AS "rows" FROM named GROUP BY client_name
), keyed AS (
    SELECT DISTINCT client_name, lower(regexp_replace(client_name, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS k FROM named
), jobs AS (
    SELECT DISTINCT client_name, job_order_number FROM named WHERE job_order_number IS NOT NULL
), edges AS (
    SELECT x.client_name AS a, y.client_name AS b FROM keyed x JOIN keyed y ON x.k = y.k AND x.client_name <> y.client_name
    UNION
    SELECT x.client_name, y.client_name FROM jobs x JOIN jobs y
      ON x.job_order_number = y.job_order_number AND x.client_name <> y.client_name
), reach(node, label) AS (
    SELECT node, node FROM nodes
    UNION
    SELECT e.b, r.label FROM reach r JOIN edges e ON e.a = r.node
), comp AS (
    SELECT node, min(label) AS component FROM reach GROUP BY node
)
SELECT n.node AS client_name, c.component AS cluster_id,
       count(*) OVER (PARTITION BY c.component) AS cluster_size, n."rows"
FROM nodes n JOIN comp c ON n.node = c.node
