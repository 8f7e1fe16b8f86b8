-- Helper view: stand-in regional panel with z-scores and indices (NULL where undefined).
WITH supp AS (
  SELECT s.s_suppkey, r.r_name FROM supplier s JOIN nation n ON s.s_nationkey = n.n_nationkey JOIN region r ON n.n_regionkey = r.r_regionkey
), cust AS (
  SELECT c.c_custkey, r.r_name FROM customer c JOIN nation n ON c.c_nationkey = n.n_nationkey JOIN region r ON n.n_regionkey = r.r_regionkey
), lines AS (
  SELECT s.r_name, CAST(l.l_shipdate AS DATE) AS day, l.* FROM lineitem l JOIN supp s ON l.l_suppkey = s.s_suppkey WHERE l.l_shipdate IS NOT NULL
), ords AS (
  SELECT c.r_name, CAST(o.o_orderdate AS DATE) AS day, o.* FROM orders o JOIN cust c ON o.o_custkey = c.c_custkey WHERE o.o_orderdate IS NOT NULL
), lm AS (
  SELECT r_name, CAST(date_trunc('month', day) AS DATE) AS date, avg(l_extendedprice) AS avg_price,
    100.0 * avg(CASE WHEN l_returnflag IS NULL THEN NULL WHEN l_returnflag = 'R' THEN 1.0 ELSE 0.0 END) AS unemp
  FROM lines GROUP BY 1, 2
), cpi AS (
  SELECT r_name, date, 100.0 * (avg_price / lag(avg_price, 12) OVER (PARTITION BY r_name ORDER BY date) - 1) AS cpi FROM lm WHERE avg_price IS NOT NULL
), om AS (
  SELECT r_name, CAST(date_trunc('month', day) AS DATE) AS date, sum(o_totalprice) AS total,
    100.0 * avg(CASE WHEN o_orderpriority IS NULL THEN NULL WHEN o_orderpriority IN ('1-URGENT', '2-HIGH') THEN 1.0 ELSE 0.0 END) AS cci
  FROM ords GROUP BY 1, 2
), gdp AS (
  SELECT r_name, date, 100.0 * (total / lag(total, 1) OVER (PARTITION BY r_name ORDER BY date) - 1) AS gdp FROM om WHERE total IS NOT NULL
), daily AS (
  SELECT r_name, day, 100.0 * max(l_discount) AS pol, 100.0 * avg(l_tax) FILTER (l_discount IS NOT NULL)
    - 100.0 * avg(l_discount) FILTER (l_tax IS NOT NULL) AS slope, CAST(max(l_quantity) AS DOUBLE) AS mq
  FROM lines GROUP BY 1, 2
), pol AS (
  SELECT r_name, CAST(date_trunc('month', day) AS DATE) AS date, arg_max(pol, day) AS pol FROM daily WHERE pol IS NOT NULL GROUP BY 1, 2
), slp AS (
  SELECT r_name, CAST(date_trunc('month', day) AS DATE) AS date, arg_max(slope, day) AS slope FROM daily WHERE slope IS NOT NULL GROUP BY 1, 2
), vix AS (
  SELECT r_name, CAST(date_trunc('month', day) AS DATE) AS date, avg(mq) AS vix FROM daily WHERE mq IS NOT NULL GROUP BY 1, 2
), panel AS (
  SELECT c.r_name, c.date, c.cpi, m.unemp, g.gdp, o.cci, p.pol, s.slope, v.vix
  FROM cpi c
  JOIN lm m ON m.r_name = c.r_name AND m.date = c.date AND m.unemp IS NOT NULL
  JOIN gdp g ON g.r_name = c.r_name AND g.date = c.date
  JOIN om o ON o.r_name = c.r_name AND o.date = c.date AND o.cci IS NOT NULL
  JOIN pol p ON p.r_name = c.r_name AND p.date = c.date
  JOIN slp s ON s.r_name = c.r_name AND s.date = c.date
  JOIN vix v ON v.r_name = c.r_name AND v.date = c.date
  WHERE c.cpi IS NOT NULL AND g.gdp IS NOT NULL
), z AS (
  SELECT r_name, date, unemp,
    CASE WHEN stddev_pop(cpi) OVER w <> 0 THEN (cpi - avg(cpi) OVER w) / stddev_pop(cpi) OVER w END AS z1,
    CASE WHEN stddev_pop(unemp) OVER w <> 0 THEN (unemp - avg(unemp) OVER w) / stddev_pop(unemp) OVER w END AS z2,
    CASE WHEN stddev_pop(-gdp) OVER w <> 0 THEN (-gdp - avg(-gdp) OVER w) / stddev_pop(-gdp) OVER w END AS z3,
    CASE WHEN stddev_pop(-cci) OVER w <> 0 THEN (-cci - avg(-cci) OVER w) / stddev_pop(-cci) OVER w END AS z4,
    CASE WHEN stddev_pop(pol) OVER w <> 0 THEN (pol - avg(pol) OVER w) / stddev_pop(pol) OVER w END AS z5,
    CASE WHEN stddev_pop(-slope) OVER w <> 0 THEN (-slope - avg(-slope) OVER w) / stddev_pop(-slope) OVER w END AS z6,
    CASE WHEN stddev_pop(vix) OVER w <> 0 THEN (vix - avg(vix) OVER w) / stddev_pop(vix) OVER w END AS z7
  FROM panel WINDOW w AS (PARTITION BY r_name)
), i AS (
  SELECT r_name, date, unemp, (z1 + z2 + z3 + z4) / 4 AS macro_stress_index, (z5 + z6 + z7) / 3 AS financial_stress_index FROM z
)
SELECT *, 0.6 * macro_stress_index + 0.4 * financial_stress_index AS overall_stress_index FROM i
