"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state exactly.

Each constant names what it computes and reads the tables as views named
invoice_lines, account_updates and workbooks.  Tests run them in DuckDB over
the same Parquet files and compare with the Spark jobs.
"""

# The four line filters; NaN is missing, and DuckDB also orders NaN above numbers.
_CLEAN = """
clean AS (
  SELECT * FROM invoice_lines
  WHERE invoice IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL
    AND quantity IS NOT NULL AND NOT isnan(quantity) AND invoice_ts IS NOT NULL
    AND price IS NOT NULL AND NOT isnan(price) AND customer_id IS NOT NULL AND country IS NOT NULL
    AND NOT contains(invoice, 'C') AND quantity > 0 AND price > 0)"""

# Exact interpolated 1st/99th percentiles and the fences 1.5 spreads beyond them.
_FENCES = _CLEAN + """,
pct AS (
  SELECT quantile_cont(quantity, 0.01) AS q01, quantile_cont(quantity, 0.99) AS q99,
         quantile_cont(price, 0.01) AS p01, quantile_cont(price, 0.99) AS p99 FROM clean),
lim AS (
  SELECT q01 - 1.5 * (q99 - q01) AS qlo, q99 + 1.5 * (q99 - q01) AS qhi,
         p01 - 1.5 * (p99 - p01) AS plo, p99 + 1.5 * (p99 - p01) AS phi FROM pct),
capped AS (
  SELECT c.* REPLACE (
           CASE WHEN quantity < qlo THEN qlo WHEN quantity > qhi THEN qhi ELSE quantity END AS quantity,
           CASE WHEN price < plo THEN plo WHEN price > phi THEN phi ELSE price END AS price)
  FROM clean c, lim)"""

_DAYS = "CAST(floor(CAST(epoch_us({end}) - epoch_us({start}) AS DOUBLE) / 86400000000.0) AS BIGINT)"

# Per-customer history over capped lines, with day counts to the analysis date.
_MEASURES = _FENCES + """,
hist AS (
  SELECT customer_id, min(invoice_ts) AS first_ts, max(invoice_ts) AS last_ts,
         count(DISTINCT invoice) AS frequency, sum(quantity * price) AS total_spend
  FROM capped GROUP BY customer_id),
measures AS (
  SELECT customer_id, frequency, total_spend,
         """ + _DAYS.format(start="first_ts", end="last_ts") + """ AS recency_days,
         """ + _DAYS.format(start="first_ts", end="TIMESTAMP '2011-12-11 00:00:00'") + """ AS tenure_days,
         total_spend / frequency AS monetary
  FROM hist),
summary AS (
  SELECT customer_id, recency_days / 7.0 AS recency, tenure_days / 7.0 AS tenure, frequency, monetary
  FROM measures WHERE frequency >= 2)"""

LEDGER_COLUMNS_SQL = "SELECT invoice, stock_code, description, quantity, invoice_ts, price, customer_id, country FROM invoice_lines"

INCOMPLETE_DROPPED_SQL = """
SELECT * FROM invoice_lines
WHERE invoice IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL
  AND quantity IS NOT NULL AND NOT isnan(quantity) AND invoice_ts IS NOT NULL
  AND price IS NOT NULL AND NOT isnan(price) AND customer_id IS NOT NULL AND country IS NOT NULL"""

CANCELLED_DROPPED_SQL = "SELECT * FROM invoice_lines WHERE invoice IS NULL OR NOT contains(invoice, 'C')"

POSITIVE_QUANTITY_SQL = "SELECT * FROM invoice_lines WHERE quantity > 0 AND NOT isnan(quantity)"

POSITIVE_PRICE_SQL = "SELECT * FROM invoice_lines WHERE price > 0 AND NOT isnan(price)"

CLEAN_LINES_SQL = "WITH " + _CLEAN + " SELECT * FROM clean"

REJECTED_LINES_SQL = """
SELECT *, CASE
    WHEN invoice IS NULL OR stock_code IS NULL OR description IS NULL OR quantity IS NULL OR isnan(quantity)
      OR invoice_ts IS NULL OR price IS NULL OR isnan(price) OR customer_id IS NULL OR country IS NULL
      THEN 'incomplete'
    WHEN contains(invoice, 'C') THEN 'cancelled'
    WHEN NOT (quantity > 0) THEN 'quantity'
    WHEN NOT (price > 0) THEN 'price' END AS reason
FROM invoice_lines
WHERE reason IS NOT NULL"""

REPEAT_CUSTOMER_FREQUENCY_SQL = "WITH " + _CLEAN + """
SELECT customer_id, count(DISTINCT invoice) AS frequency FROM clean
GROUP BY customer_id HAVING count(DISTINCT invoice) >= 2"""

CLEAN_QUANTILES_SQL = "WITH " + _CLEAN + """
SELECT 'quantity' AS "column", unnest([0.01, 0.25, 0.5, 0.75, 0.99]::DOUBLE[]) AS p,
       unnest(quantile_cont(quantity, [0.01, 0.25, 0.5, 0.75, 0.99])) AS value FROM clean
UNION ALL
SELECT 'price', unnest([0.01, 0.25, 0.5, 0.75, 0.99]::DOUBLE[]),
       unnest(quantile_cont(price, [0.01, 0.25, 0.5, 0.75, 0.99])) FROM clean"""

OUTLIER_FENCES_SQL = "WITH " + _FENCES + """
SELECT 'quantity' AS "column", q01, q99, qlo AS lower, qhi AS upper FROM pct, lim
UNION ALL
SELECT 'price', p01, p99, plo, phi FROM pct, lim"""

CAPPED_LINES_SQL = "WITH " + _FENCES + " SELECT * FROM capped"

LINE_TOTALS_SQL = "WITH " + _FENCES + " SELECT *, quantity * price AS total_price FROM capped"

DAYS_TO_AS_OF_SQL = "WITH " + _CLEAN + " SELECT *, " + _DAYS.format(
    start="invoice_ts", end="TIMESTAMP '2011-12-11 00:00:00'"
) + " AS days_to_as_of FROM clean"

CUSTOMER_RECENCY_SQL = "WITH " + _MEASURES + " SELECT customer_id, recency_days FROM measures"

CUSTOMER_TENURE_SQL = "WITH " + _MEASURES + " SELECT customer_id, tenure_days FROM measures"

CUSTOMER_FREQUENCY_SQL = "WITH " + _MEASURES + " SELECT customer_id, frequency FROM measures"

CUSTOMER_SPEND_SQL = "WITH " + _MEASURES + " SELECT customer_id, total_spend FROM measures"

DAYS_AND_WEEKS_SQL = "WITH " + _MEASURES + """
SELECT customer_id, recency_days, tenure_days, recency_days / 7.0 AS recency, tenure_days / 7.0 AS tenure
FROM measures"""

AVERAGE_ORDER_VALUE_SQL = "WITH " + _MEASURES + " SELECT customer_id, total_spend, frequency, monetary FROM measures"

CUSTOMER_SUMMARY_SQL = "WITH " + _MEASURES + " SELECT * FROM summary"

SUMMARY_PREVIEW_SQL = "WITH " + _MEASURES + " SELECT * FROM summary ORDER BY customer_id LIMIT 5"

TOP_AVERAGE_ORDER_VALUE_SQL = "WITH " + _MEASURES + """
SELECT CAST(row_number() OVER (ORDER BY monetary DESC, customer_id) AS INTEGER) AS rank, *
FROM summary ORDER BY monetary DESC, customer_id LIMIT 10"""

FORMULA_LIFETIME_VALUE_SQL = "WITH " + _MEASURES + """,
churn AS (SELECT count(*) FILTER (WHERE frequency = 1) / count(*) AS churn_rate FROM measures)
SELECT customer_id, frequency, monetary, CAST(churn_rate AS DOUBLE) AS churn_rate,
       CASE WHEN churn_rate > 0 THEN frequency * monetary / churn_rate * 1.0 END AS clv
FROM measures, churn"""

NULL_COUNTS_SQL = """
SELECT "column", nulls, rows FROM (
  SELECT count(*) AS rows,
    count(*) FILTER (WHERE invoice IS NULL) AS invoice,
    count(*) FILTER (WHERE line_no IS NULL) AS line_no,
    count(*) FILTER (WHERE stock_code IS NULL) AS stock_code,
    count(*) FILTER (WHERE description IS NULL) AS description,
    count(*) FILTER (WHERE quantity IS NULL OR isnan(quantity)) AS quantity,
    count(*) FILTER (WHERE invoice_ts IS NULL) AS invoice_ts,
    count(*) FILTER (WHERE price IS NULL OR isnan(price)) AS price,
    count(*) FILTER (WHERE customer_id IS NULL) AS customer_id,
    count(*) FILTER (WHERE country IS NULL) AS country,
    count(*) FILTER (WHERE received_at IS NULL) AS received_at
  FROM invoice_lines)
UNPIVOT (nulls FOR "column" IN (invoice, line_no, stock_code, description, quantity, invoice_ts, price,
                                customer_id, country, received_at))"""


def _profile(source: str, columns: list[str]) -> str:
    parts = []
    for c in columns:
        v = f"CAST({c} AS DOUBLE)"
        parts.append(
            f"""SELECT '{c}' AS "column", count({v}) AS count, avg({v}) AS mean, stddev_samp({v}) AS std,
       min({v}) AS min, quantile_cont({v}, 0.25) AS p25, quantile_cont({v}, 0.5) AS p50,
       quantile_cont({v}, 0.75) AS p75, max({v}) AS max FROM {source}"""
        )
    return "\nUNION ALL\n".join(parts)


PROFILE_NUMERIC_SQL = _profile("invoice_lines", ["quantity", "price", "customer_id"])

SUMMARY_PROFILE_SQL = "WITH " + _MEASURES + "\n" + _profile("summary", ["recency", "tenure", "frequency", "monetary"])

_PROFILE_PROBS = "[0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99]"

PROFILE_PERCENTILES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", unnest({_PROFILE_PROBS}::DOUBLE[]) AS p,
       unnest(quantile_cont(CAST({c} AS DOUBLE), {_PROFILE_PROBS})) AS value FROM invoice_lines"""
    for c in ("quantity", "price", "customer_id")
)

# One row per group of lines equal except received_at, keeping the earliest received_at.
LEDGER_WITHOUT_COPIES_SQL = """
SELECT invoice, line_no, stock_code, description, quantity, invoice_ts, price, customer_id, country,
       min(received_at) AS received_at
FROM invoice_lines
GROUP BY invoice, line_no, stock_code, description, quantity, invoice_ts, price, customer_id, country"""

CALIBRATION_HOLDOUT_SQL = """
WITH lines_before AS (SELECT * FROM invoice_lines WHERE invoice_ts < TIMESTAMP '2011-06-01 00:00:00'),
""" + _MEASURES.replace("FROM invoice_lines", "FROM lines_before").replace(
    "TIMESTAMP '2011-12-11 00:00:00'", "TIMESTAMP '2011-06-01 00:00:00'"
).replace("clean AS (", "clean AS (", 1) + """,
allclean AS (""" + _CLEAN.split("AS (", 1)[1] + """,
after AS (
  SELECT customer_id, count(DISTINCT invoice) AS n FROM allclean
  WHERE invoice_ts >= TIMESTAMP '2011-06-01 00:00:00' AND invoice_ts < TIMESTAMP '2011-12-11 00:00:00'
  GROUP BY customer_id)
SELECT s.*,
       """ + _DAYS.format(start="TIMESTAMP '2011-06-01 00:00:00'", end="TIMESTAMP '2011-12-11 00:00:00'") + """ / 7.0
         AS holdout_weeks,
       coalesce(a.n, 0) AS holdout_purchases
FROM summary s LEFT JOIN after a USING (customer_id)"""

# Fixed purchase parameters r, alpha, a, b for the model checks.
_PURCHASE = "7.0 AS r, 204.0 AS alpha, 0.54 AS a, 4.8 AS b"

PROBABILITY_ALIVE_SQL = "WITH " + _MEASURES + """,
par AS (SELECT """ + _PURCHASE + """),
ab AS (
  SELECT customer_id, frequency AS x,
         -(r + frequency) * ln(alpha + tenure) AS ta,
         ln(a) - ln(b + frequency - 1) - (r + frequency) * ln(alpha + recency) AS tb
  FROM summary, par)
SELECT customer_id, CASE WHEN x > 0 THEN 1.0 / (1.0 + exp(tb - ta)) ELSE 1.0 END AS alive FROM ab"""

PURCHASE_LOG_LIKELIHOOD_SQL = "WITH " + _MEASURES + """,
par AS (SELECT """ + _PURCHASE + """),
terms AS (
  SELECT lgamma(r + frequency) - lgamma(r) + r * ln(alpha) + lgamma(a + b) + lgamma(b + frequency)
           - lgamma(b) - lgamma(a + b + frequency) AS k,
         -(r + frequency) * ln(alpha + tenure) AS ta,
         ln(a) - ln(b + frequency - 1) - (r + frequency) * ln(alpha + recency) AS tb,
         frequency AS x
  FROM summary, par),
ll AS (
  SELECT k + CASE WHEN x > 0 THEN greatest(ta, tb) + ln(exp(ta - greatest(ta, tb)) + exp(tb - greatest(ta, tb)))
                  ELSE ta END AS ll FROM terms)
SELECT count(*) AS customers, sum(ll) AS total_ll, sum(ll) / count(*) AS mean_ll FROM ll"""

# Fixed spend parameters p, q, v.
_SPEND = "4.1 AS p, 0.66 AS q, 4.0 AS v"

SPEND_LOG_LIKELIHOOD_SQL = "WITH " + _MEASURES + """,
par AS (SELECT """ + _SPEND + """),
ll AS (
  SELECT lgamma(p * frequency + q) - lgamma(p * frequency) - lgamma(q) + q * ln(v)
         + (p * frequency - 1) * ln(monetary) + p * frequency * ln(frequency)
         - (p * frequency + q) * ln(v + frequency * monetary) AS ll
  FROM summary, par)
SELECT count(*) AS customers, sum(ll) AS total_ll, sum(ll) / count(*) AS mean_ll FROM ll"""

EXPECTED_SPEND_SQL = "WITH " + _MEASURES + """,
par AS (SELECT """ + _SPEND + """)
SELECT customer_id, p * (v + frequency * monetary) / (p * frequency + q - 1) AS expected_average_profit
FROM summary, par"""

FREQUENCY_FIT_TABLE_SQL = "WITH " + _MEASURES + """,
par AS (SELECT """ + _PURCHASE + """),
ns AS (SELECT unnest(range(0, 7)) AS n),
js AS (SELECT unnest(range(0, 7)) AS j),
nb AS (
  SELECT s.customer_id, j,
         exp(lgamma(r + j) - lgamma(r) - lgamma(j + 1) + r * ln(alpha / (alpha + tenure)))
           * pow(tenure / (alpha + tenure), j) AS nb
  FROM summary s, par, js),
prob AS (
  SELECT n.n, nb.customer_id,
         exp(lgamma(a) + lgamma(b + n.n) - lgamma(a + b + n.n) - (lgamma(a) + lgamma(b) - lgamma(a + b))) * nb.nb
         + CASE WHEN n.n > 0 THEN
             exp(lgamma(a + 1) + lgamma(b + n.n - 1) - lgamma(a + b + n.n) - (lgamma(a) + lgamma(b) - lgamma(a + b)))
             * (1 - (SELECT coalesce(sum(e.nb), 0) FROM nb e WHERE e.customer_id = nb.customer_id AND e.j < n.n))
           ELSE 0 END AS pr
  FROM ns n JOIN nb ON nb.j = n.n, par)
SELECT CAST(ns.n AS INTEGER) AS n,
       (SELECT count(*) FROM summary WHERE frequency = ns.n) AS actual,
       coalesce((SELECT sum(pr) FROM prob WHERE prob.n = ns.n), 0.0) AS modelled
FROM ns"""

# Lines whose invoice time is over 7 days before the latest invoice time of any
# line received strictly earlier are late; the rest that pass cleaning count.
DAILY_REVENUE_SQL = """
WITH seen AS (
  SELECT *, max(invoice_ts) OVER (ORDER BY epoch_us(received_at)
                                  RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
  FROM invoice_lines),
on_time AS (
  SELECT * EXCLUDE (latest_before) FROM seen
  WHERE NOT coalesce(invoice_ts < latest_before - INTERVAL 7 DAY, false)),
kept AS (
  SELECT * FROM on_time
  WHERE invoice IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL
    AND quantity IS NOT NULL AND NOT isnan(quantity) AND invoice_ts IS NOT NULL
    AND price IS NOT NULL AND NOT isnan(price) AND customer_id IS NOT NULL AND country IS NOT NULL
    AND NOT contains(invoice, 'C') AND quantity > 0 AND price > 0)
SELECT CAST(invoice_ts AS DATE) AS day, count(*) AS lines, count(DISTINCT invoice) AS invoices,
       sum(quantity * price) AS revenue
FROM kept GROUP BY 1"""

# One row per customer of the capped lines, with the month of its first purchase.
_BUYERS = _FENCES + """,
buyers AS (
  SELECT customer_id, CAST(date_trunc('month', min(invoice_ts)) AS DATE) AS cohort_month,
         count(DISTINCT invoice) AS invoices, sum(quantity * price) AS revenue
  FROM capped GROUP BY customer_id)"""

CUSTOMER_COHORTS_SQL = "WITH " + _BUYERS + """
SELECT cohort_month, count(*) AS customers, count(*) FILTER (invoices >= 2) AS repeat_customers,
       sum(revenue) AS revenue, coalesce(sum(revenue) FILTER (invoices >= 2), 0) AS repeat_revenue
FROM buyers GROUP BY cohort_month"""

COHORT_RETENTION_SQL = "WITH " + _BUYERS + """,
sizes AS (SELECT cohort_month, count(*) AS cohort_customers FROM buyers GROUP BY cohort_month),
active AS (
  SELECT cohort_month, datediff('month', cohort_month, CAST(invoice_ts AS DATE)) AS months_since,
         count(DISTINCT customer_id) AS active_customers, sum(quantity * price) AS revenue
  FROM capped JOIN buyers USING (customer_id) GROUP BY ALL)
SELECT cohort_month, months_since, cohort_customers, active_customers,
       active_customers / cohort_customers AS retention, active.revenue
FROM active JOIN sizes USING (cohort_month)"""

REVENUE_BY_CHANNEL_SQL = "WITH " + _FENCES + """,
entries AS (
  SELECT customer_id, updated_at, min(lower(trim(channel))) AS channel FROM account_updates GROUP BY ALL)
SELECT CAST(date_trunc('month', invoice_ts) AS DATE) AS month, e.channel, count(DISTINCT c.customer_id) AS customers,
       count(DISTINCT invoice) AS invoices, sum(quantity * price) AS revenue
FROM capped c ASOF LEFT JOIN entries e ON c.customer_id = e.customer_id AND c.invoice_ts >= e.updated_at
GROUP BY ALL"""
