"""Plain SQL statements of what the jobs compute, written for DuckDB.

Each constant is one ``SELECT`` over the input tables registered as views
under their own names (``invoice_versions``, ``invoice_versions_v2``,
``invoice_files``, ``customer_terms``).  They follow the definitions literally (daily rows, cross
joins, correlated filters) rather than the Spark plans, so the tests can
compare two independent derivations.  ``as_of`` is the load date of the
newest batch, as in :mod:`agingledger.jobs`.
"""

from __future__ import annotations

# Snapshot precedence: newest batch, then greatest modifiedDate (NULL lowest),
# then the remaining columns, the same order as the Spark ranking.
_PRECEDENCE = """load_suffix DESC, modifiedDate DESC NULLS LAST, invoiceNumber DESC NULLS LAST,
    customerRef DESC NULLS LAST, issueDate DESC NULLS LAST, dueDate DESC NULLS LAST,
    sourceModifiedDate DESC NULLS LAST, paidOnDate DESC NULLS LAST, totalAmount DESC NULLS LAST,
    amountDue DESC NULLS LAST, status DESC NULLS LAST, paymentAllocations DESC NULLS LAST"""


def _as_of(tables: str = "invoice_versions") -> str:
    return (
        "(SELECT CAST(strptime(substr(max(load_suffix), 1, 10), '%Y_%m_%d') AS DATE) AS as_of"
        f" FROM {tables})"
    )


def _stg(source: str = "invoice_versions") -> str:
    return f"""
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_PRECEDENCE}) AS rn
  FROM {source}
),
stg AS (
  SELECT id AS invoice_id, invoiceNumber AS invoice_number,
    customerRef.id AS customer_id, customerRef.companyName AS customer_name,
    TRY_CAST(substr(issueDate, 1, 10) AS DATE) AS invoice_issue_date,
    TRY_CAST(substr(dueDate, 1, 10) AS DATE) AS invoice_due_date,
    TRY_CAST(substr(modifiedDate, 1, 10) AS DATE) AS last_modified_date,
    TRY_CAST(substr(paidOnDate, 1, 10) AS DATE) AS invoice_paid_date,
    totalAmount AS invoice_amount_total, amountDue AS current_invoice_amount_due,
    status AS invoice_status, paymentAllocations AS payment_allocations
  FROM ranked WHERE rn = 1
)"""


_PAY = """
pay AS (
  SELECT u.a.payment.id AS payment_id, s.invoice_id, s.invoice_number, s.customer_id,
    s.customer_name, TRY_CAST(substr(u.a.payment.paidOnDate, 1, 10) AS DATE) AS payment_date,
    u.a.payment.totalAmount AS payment_amount
  FROM stg s, unnest(s.payment_allocations) AS u(a)
  WHERE u.a.payment IS NOT NULL AND u.a.payment.id IS NOT NULL
)"""


def _hist(as_of_sql: str) -> str:
    return f"""
params AS {as_of_sql},
inv AS (
  SELECT s.*, coalesce(s.invoice_amount_total, 0) AS total
  FROM stg s, params
  WHERE s.invoice_issue_date IS NOT NULL AND s.invoice_issue_date < params.as_of
),
days AS (
  SELECT inv.*, CAST(g.d AS DATE) AS report_date
  FROM inv, params, generate_series(CAST(inv.invoice_issue_date + 1 AS TIMESTAMP),
    CAST(params.as_of AS TIMESTAMP), INTERVAL 1 DAY) AS g(d)
),
paid AS (
  SELECT d.report_date, d.customer_name, d.customer_id, d.invoice_issue_date, d.invoice_due_date,
    d.invoice_id, d.total,
    CASE WHEN count(p.payment_date) FILTER (WHERE p.payment_date <= d.report_date) = 0
      THEN CAST(0 AS DECIMAL(38, 9))
      ELSE coalesce(sum(p.payment_amount) FILTER (
        WHERE p.payment_date <= d.report_date OR p.payment_date IS NULL), 0) END AS paid
  FROM days d LEFT JOIN pay p ON p.invoice_id = d.invoice_id
  GROUP BY ALL
),
hist AS (
  SELECT report_date, customer_name, customer_id, invoice_issue_date, invoice_due_date, invoice_id,
    CASE WHEN paid = 0 THEN 'Submitted' WHEN paid >= total THEN 'Paid' ELSE 'PartiallyPaid' END
      AS invoice_payment_status,
    CAST(total AS DECIMAL(38, 9)) AS invoice_amount_total,
    CAST(paid AS DECIMAL(38, 9)) AS invoice_amount_paid_to_date,
    CAST(total - paid AS DECIMAL(38, 9)) AS invoice_amount_outstanding
  FROM paid
)"""


def _report(key: str = "customer_name", null_counts: bool = False) -> str:
    """What each key owed on each day: one sum over the balances, with a zero for every key and day.

    Balances without a key count only if ``null_counts``.
    """
    owed = "invoice_amount_outstanding" if null_counts else f"if({key} IS NULL, 0, invoice_amount_outstanding)"
    total = "CAST(coalesce(sum(owed) FILTER ({}), 0) AS DECIMAL(38, 9)) AS {}"
    columns = ", ".join(
        total.format(when, name)
        for name, when in {
            "AR_current": "late < 0",
            "AR_0_30": "late BETWEEN 0 AND 30",
            "AR_31_60": "late BETWEEN 31 AND 60",
            "AR_61plus": "late > 60 OR late IS NULL",
        }.items()
    )
    return f"""
report AS (
  SELECT report_date, {key}, {columns}
  FROM (
    SELECT report_date, {key}, report_date - invoice_due_date AS late, {owed} AS owed FROM hist
    UNION ALL
    SELECT CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE), {key}, 0, 0
    FROM (SELECT {key}, min(min(report_date)) OVER () AS first_day, max(max(report_date)) OVER () AS last_day FROM hist GROUP BY {key})
  )
  GROUP BY report_date, {key}
)"""


_STG_COLUMNS = """invoice_id, invoice_number, customer_id, customer_name, invoice_issue_date,
  invoice_due_date, last_modified_date, invoice_paid_date, invoice_amount_total,
  current_invoice_amount_due, invoice_status, payment_allocations"""

_DIM_COLUMNS = """invoice_id, invoice_number, customer_id, customer_name, invoice_issue_date,
  invoice_due_date, last_modified_date, invoice_paid_date, invoice_amount_total,
  current_invoice_amount_due, invoice_status"""

_HIST_COLUMNS = """report_date, customer_name, invoice_issue_date, invoice_due_date, invoice_id,
  invoice_payment_status, invoice_amount_total, invoice_amount_paid_to_date,
  invoice_amount_outstanding"""

_REPORT_COLUMNS = "report_date, customer_name, AR_current, AR_0_30, AR_31_60, AR_61plus"

STG_INVOICES = f"WITH {_stg()} SELECT {_STG_COLUMNS} FROM stg"

DIM_INVOICES = f"WITH {_stg()} SELECT {_DIM_COLUMNS} FROM stg"

FCT_INVOICE_PAYMENTS = f"WITH {_stg()}, {_PAY} SELECT * FROM pay"

FCT_INVOICE_BALANCE_HISTORY = (
    f"WITH {_stg()}, {_PAY}, {_hist(_as_of())} SELECT {_HIST_COLUMNS} FROM hist"
)

AR_AGING_HISTORY = (
    f"WITH {_stg()}, {_PAY}, {_hist(_as_of())}, {_report()} "
    f"SELECT {_REPORT_COLUMNS} FROM report ORDER BY report_date, customer_name NULLS FIRST"
)

AR_AGING_ON_DATE = (
    f"WITH {_stg()}, {_PAY}, {_hist(_as_of())}, {_report()} "
    f"SELECT {_REPORT_COLUMNS} FROM report, params WHERE report.report_date = params.as_of"
)


def _base(source: str = "invoice_versions", as_of_sql: str | None = None) -> str:
    return f"WITH {_stg(source)}, {_PAY}, {_hist(as_of_sql or _as_of())}"


AR_AGING_MONTH_END = (
    f"{_base()}, {_report()} SELECT {_REPORT_COLUMNS} FROM report "
    "WHERE report_date = last_day(report_date)"
)

AR_AGING_BY_CUSTOMER_ID = (
    f"{_base()}, {_report('customer_id', True)} "
    "SELECT report_date, customer_id, AR_current, AR_0_30, AR_31_60, AR_61plus FROM report"
)

AR_TOTALS_DAILY = f"""{_base()}, {_report()}
SELECT report_date,
  CAST(sum(AR_current) AS DECIMAL(38, 9)) AS AR_current,
  CAST(sum(AR_0_30) AS DECIMAL(38, 9)) AS AR_0_30,
  CAST(sum(AR_31_60) AS DECIMAL(38, 9)) AS AR_31_60,
  CAST(sum(AR_61plus) AS DECIMAL(38, 9)) AS AR_61plus,
  CAST(sum(AR_current + AR_0_30 + AR_31_60 + AR_61plus) AS DECIMAL(38, 9)) AS total_outstanding,
  count(*) FILTER (WHERE AR_current <> 0 OR AR_0_30 <> 0 OR AR_31_60 <> 0 OR AR_61plus <> 0)
    AS customer_count
FROM report GROUP BY report_date"""

AR_AGING_CUSTOM_BUCKETS = f"""{_base()}, {_report()}
SELECT report_date, customer_name, 0 AS bucket, AR_current AS amount FROM report
UNION ALL SELECT report_date, customer_name, 1, AR_0_30 FROM report
UNION ALL SELECT report_date, customer_name, 2, AR_31_60 FROM report
UNION ALL SELECT report_date, customer_name, 3, AR_61plus FROM report"""

TOP_DEBTORS_ON_DATE = f"""{_base()}, {_report()},
totals AS (
  SELECT r.*, CAST(AR_current + AR_0_30 + AR_31_60 + AR_61plus AS DECIMAL(38, 9)) AS total
  FROM report r, params WHERE r.report_date = params.as_of AND r.customer_name IS NOT NULL
),
top AS (
  SELECT *, CAST(row_number() OVER (ORDER BY total DESC, customer_name ASC) AS INTEGER) AS rank
  FROM totals
)
SELECT rank, customer_name, total, AR_current, AR_0_30, AR_31_60, AR_61plus FROM top WHERE rank <= 10"""

INVOICE_BALANCE_ON_DATE = (
    f"{_base()} SELECT {_HIST_COLUMNS} FROM hist, params WHERE hist.report_date = params.as_of"
)

OPEN_INVOICES_ON_DATE = f"""{_base()}
SELECT invoice_id, customer_name, invoice_due_date,
  CAST(report_date - invoice_due_date AS INTEGER) AS days_past_due,
  CASE WHEN report_date - invoice_due_date < 0 THEN 'AR_current'
    WHEN report_date - invoice_due_date <= 30 THEN 'AR_0_30'
    WHEN report_date - invoice_due_date <= 60 THEN 'AR_31_60' ELSE 'AR_61plus' END AS bucket,
  invoice_amount_outstanding
FROM hist, params WHERE hist.report_date = params.as_of AND invoice_amount_outstanding <> 0"""

OVERPAID_INVOICES_ON_DATE = f"""{_base()}
SELECT invoice_id, customer_name, invoice_amount_total, invoice_amount_paid_to_date,
  CAST(-invoice_amount_outstanding AS DECIMAL(38, 9)) AS credit
FROM hist, params WHERE hist.report_date = params.as_of AND invoice_amount_outstanding < 0"""

AR_DAILY_MOVEMENTS = f"""{_base()},
steps AS (
  SELECT report_date, invoice_id,
    CASE WHEN report_date = invoice_issue_date + 1 THEN invoice_amount_total ELSE 0 END AS invoiced,
    invoice_amount_paid_to_date - coalesce(lag(invoice_amount_paid_to_date) OVER (
      PARTITION BY invoice_id ORDER BY report_date), 0) AS collected,
    invoice_amount_outstanding
  FROM hist
)
SELECT report_date, CAST(sum(invoiced) AS DECIMAL(38, 9)) AS invoiced,
  CAST(sum(collected) AS DECIMAL(38, 9)) AS collected,
  CAST(sum(invoice_amount_outstanding) AS DECIMAL(38, 9)) AS outstanding
FROM steps GROUP BY report_date"""

AR_ROLLFORWARD_MONTHLY = f"""{_base()},
bounds AS (SELECT min(report_date) AS first_day, max(report_date) AS last_day FROM hist),
months AS (
  SELECT CAST(m AS DATE) AS month FROM bounds,
    generate_series(CAST(date_trunc('month', first_day) AS TIMESTAMP),
      CAST(date_trunc('month', last_day) AS TIMESTAMP), INTERVAL 1 MONTH) g(m)
),
names AS (SELECT DISTINCT customer_name FROM hist),
closing_day AS (
  SELECT month, least(CAST(last_day(month) AS DATE), (SELECT last_day FROM bounds)) AS day FROM months
),
grid AS (SELECT n.customer_name, c.month, c.day FROM names n CROSS JOIN closing_day c),
closing AS (
  SELECT g.customer_name, g.month,
    CAST(coalesce(sum(h.invoice_amount_outstanding), 0) AS DECIMAL(38, 9)) AS closing
  FROM grid g LEFT JOIN hist h
    ON h.customer_name IS NOT DISTINCT FROM g.customer_name AND h.report_date = g.day
  GROUP BY 1, 2
),
invoiced AS (
  SELECT g.customer_name, g.month,
    CAST(coalesce(sum(i.total), 0) AS DECIMAL(38, 9)) AS invoiced
  FROM grid g LEFT JOIN inv i
    ON i.customer_name IS NOT DISTINCT FROM g.customer_name
    AND date_trunc('month', i.invoice_issue_date + 1) = g.month
  GROUP BY 1, 2
),
rolled AS (
  SELECT c.customer_name, c.month,
    CAST(coalesce(lag(c.closing) OVER (PARTITION BY c.customer_name ORDER BY c.month), 0) AS DECIMAL(38, 9)) AS opening,
    i.invoiced, c.closing
  FROM closing c JOIN invoiced i
    ON i.customer_name IS NOT DISTINCT FROM c.customer_name AND i.month = c.month
)
SELECT customer_name, month, opening, invoiced,
  CAST(opening + invoiced - closing AS DECIMAL(38, 9)) AS collected, closing
FROM rolled"""

# Days sales outstanding per customer name and month from the roll-forward:
# closing balance times the report days in the month over the month's billing.
DSO_MONTHLY = f"""WITH rf AS ({AR_ROLLFORWARD_MONTHLY}),
cut AS {_as_of()}
SELECT rf.customer_name, rf.month, rf.closing, rf.invoiced,
  date_diff('day', rf.month, least(CAST(last_day(rf.month) AS DATE), cut.as_of)) + 1 AS days,
  CASE WHEN rf.invoiced > 0 THEN CAST(rf.closing AS DOUBLE)
    * (date_diff('day', rf.month, least(CAST(last_day(rf.month) AS DATE), cut.as_of)) + 1)
    / CAST(rf.invoiced AS DOUBLE) END AS dso
FROM rf CROSS JOIN cut"""

INVOICE_STATUS_DAILY_COUNTS = f"""{_base()}
SELECT report_date, invoice_payment_status, count(*) AS invoices,
  CAST(sum(invoice_amount_outstanding) AS DECIMAL(38, 9)) AS outstanding
FROM hist GROUP BY 1, 2"""

INVOICE_PAYMENT_SEGMENTS = f"""{_base()},
marked AS (
  SELECT *, CASE WHEN lag(invoice_amount_paid_to_date) OVER w IS DISTINCT FROM invoice_amount_paid_to_date
    THEN 1 ELSE 0 END AS starts
  FROM hist WINDOW w AS (PARTITION BY invoice_id ORDER BY report_date)
),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY invoice_id ORDER BY report_date) AS run FROM marked
)
SELECT invoice_id, min(report_date) AS from_date, max(report_date) AS to_date,
  any_value(invoice_amount_paid_to_date) AS paid, any_value(invoice_amount_outstanding) AS outstanding,
  any_value(invoice_payment_status) AS status
FROM numbered GROUP BY invoice_id, run"""

INVOICE_SETTLEMENT_DATES = f"""{_base()},
per AS (
  SELECT invoice_id, any_value(customer_name) AS customer_name,
    any_value(invoice_issue_date) AS issue, any_value(invoice_due_date) AS due,
    min(report_date) FILTER (WHERE invoice_payment_status = 'Paid') AS first_paid_date,
    bool_or(invoice_payment_status = 'Paid' AND report_date = (SELECT as_of FROM params)) AS paid_at_as_of
  FROM hist GROUP BY invoice_id
)
SELECT invoice_id, customer_name, first_paid_date,
  CAST(first_paid_date - issue AS INTEGER) AS days_to_settle,
  CAST(first_paid_date - due AS INTEGER) AS days_past_due_at_settlement,
  paid_at_as_of
FROM per"""

INVOICE_SOURCE_RECONCILIATION = f"""{_base()},
joined AS (
  SELECT d.invoice_id, d.invoice_status, h.invoice_payment_status AS derived_status,
    d.current_invoice_amount_due, h.invoice_amount_outstanding AS outstanding
  FROM stg d JOIN hist h ON h.invoice_id = d.invoice_id, params
  WHERE h.report_date = params.as_of AND d.invoice_id IS NOT NULL
)
SELECT *, invoice_status IS DISTINCT FROM derived_status AS status_differs,
  current_invoice_amount_due IS DISTINCT FROM outstanding AS amount_differs
FROM joined
WHERE invoice_status IS DISTINCT FROM derived_status
  OR current_invoice_amount_due IS DISTINCT FROM outstanding"""

PAYMENT_DATE_ANOMALIES = f"""{_base()},
r AS (
  SELECT p.payment_id, p.invoice_id, p.payment_date, d.invoice_issue_date, p.payment_amount,
    CASE WHEN p.payment_date IS NULL THEN 'undated'
      WHEN p.payment_date < d.invoice_issue_date THEN 'before_issue'
      WHEN p.payment_date > params.as_of THEN 'after_as_of' END AS reason
  FROM pay p JOIN stg d ON d.invoice_id = p.invoice_id, params
)
SELECT * FROM r WHERE reason IS NOT NULL"""

UNIDENTIFIED_PAYMENT_ALLOCATIONS = f"""WITH {_stg()},
el AS (
  SELECT s.invoice_id, s.customer_name, CAST(i.i AS INTEGER) AS position,
    s.payment_allocations[i.i + 1] AS a
  FROM stg s, range(CAST(coalesce(len(s.payment_allocations), 0) AS BIGINT)) AS i(i)
)
SELECT invoice_id, customer_name, position,
  CASE WHEN a.payment IS NULL THEN 'null_payment' ELSE 'null_payment_id' END AS reason,
  TRY_CAST(substr(a.payment.paidOnDate, 1, 10) AS DATE) AS payment_date,
  a.payment.totalAmount AS amount
FROM el WHERE a.payment IS NULL OR a.payment.id IS NULL"""

CASH_RECEIPTS_DAILY = f"""WITH {_stg()}, {_PAY}
SELECT payment_date, count(*) AS payments,
  CAST(coalesce(sum(payment_amount) FILTER (WHERE payment_amount > 0), 0) AS DECIMAL(38, 9)) AS received,
  CAST(coalesce(sum(-payment_amount) FILTER (WHERE payment_amount < 0), 0) AS DECIMAL(38, 9)) AS refunded,
  CAST(coalesce(sum(payment_amount) FILTER (WHERE payment_amount > 0), 0)
    - coalesce(sum(-payment_amount) FILTER (WHERE payment_amount < 0), 0) AS DECIMAL(38, 9)) AS net
FROM pay WHERE payment_date IS NOT NULL GROUP BY payment_date"""

CUSTOMER_NAME_CONFLICTS = f"""WITH {_stg()},
d AS (SELECT customer_id, customer_name FROM stg WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL)
SELECT 'id_many_names' AS kind, customer_id AS value,
  list_sort(list_distinct(list(customer_name))) AS variants, count(*) AS invoices
FROM d GROUP BY customer_id HAVING count(DISTINCT customer_name) >= 2
UNION ALL
SELECT 'name_many_ids', customer_name, list_sort(list_distinct(list(customer_id))), count(*)
FROM d GROUP BY customer_name HAVING count(DISTINCT customer_id) >= 2"""

CUSTOMER_ENTITY_RESOLUTION = f"""WITH RECURSIVE {_stg()},
pairs AS (
  SELECT DISTINCT customer_id, customer_name FROM stg
  WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL
),
links AS (
  SELECT DISTINCT a.customer_id AS src, b.customer_id AS dst
  FROM pairs a JOIN pairs b ON a.customer_name = b.customer_name
),
reach(src, dst) AS (
  SELECT src, dst FROM links
  UNION
  SELECT r.src, l.dst FROM reach r JOIN links l ON l.src = r.dst
),
ent AS (SELECT src AS customer_id, min(dst) AS entity_id FROM reach GROUP BY src),
sizes AS (
  SELECT e.entity_id, count(DISTINCT p.customer_id) AS entity_ids,
    count(DISTINCT p.customer_name) AS entity_names
  FROM ent e JOIN pairs p ON p.customer_id = e.customer_id GROUP BY e.entity_id
)
SELECT e.customer_id, e.entity_id, s.entity_ids, s.entity_names
FROM ent e JOIN sizes s ON s.entity_id = e.entity_id"""

# Daily aging per customer entity: the per-id report summed over the ids of
# each resolved entity; ids outside every entity stand for themselves.
AR_AGING_BY_ENTITY = f"""WITH byid AS ({AR_AGING_BY_CUSTOMER_ID}),
ent AS ({CUSTOMER_ENTITY_RESOLUTION})
SELECT b.report_date, coalesce(e.entity_id, b.customer_id) AS entity_id,
  sum(b.AR_current) AS AR_current, sum(b.AR_0_30) AS AR_0_30,
  sum(b.AR_31_60) AS AR_31_60, sum(b.AR_61plus) AS AR_61plus
FROM byid b LEFT JOIN ent e ON e.customer_id = b.customer_id
GROUP BY 1, 2"""

PAYMENT_ID_DUPLICATES = f"""WITH {_stg()}, {_PAY}
SELECT payment_id, count(*) AS occurrences FROM pay WHERE payment_id IS NOT NULL
GROUP BY payment_id HAVING count(*) > 1"""

ORPHAN_PAYMENTS = f"""WITH {_stg()}, {_PAY}
SELECT p.* FROM pay p
WHERE p.invoice_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg d WHERE d.invoice_id = p.invoice_id)"""

NULL_INVOICE_ID_ROWS = f"WITH {_stg()} SELECT {_DIM_COLUMNS} FROM stg WHERE invoice_id IS NULL"

REPORT_GRAIN_VIOLATIONS = f"""{_base()}, {_report()},
g AS (SELECT customer_name || strftime(report_date, '%Y-%m-%d') AS grain FROM report)
SELECT 'not_null' AS kind, CAST(NULL AS VARCHAR) AS grain, count(*) AS rows FROM g
WHERE grain IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'unique', grain, count(*) FROM g WHERE grain IS NOT NULL GROUP BY grain HAVING count(*) > 1"""

WAREHOUSE_CHECK_SUITE = f"""{_base()}, {_report()},
hg AS (SELECT invoice_id || strftime(report_date, '%Y-%m-%d') AS g FROM hist),
rg AS (SELECT customer_name || strftime(report_date, '%Y-%m-%d') AS g FROM report),
results AS (
  SELECT 'stg_invoices' AS model, 'unique' AS check_name, 'invoice_id' AS column_name,
    (SELECT count(*) FROM (SELECT invoice_id FROM stg WHERE invoice_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'stg_invoices', 'not_null', 'invoice_id', (SELECT count(*) FROM stg WHERE invoice_id IS NULL)
  UNION ALL SELECT 'dim_invoices', 'unique', 'invoice_id',
    (SELECT count(*) FROM (SELECT invoice_id FROM stg WHERE invoice_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_invoices', 'not_null', 'invoice_id', (SELECT count(*) FROM stg WHERE invoice_id IS NULL)
  UNION ALL SELECT 'fct_invoice_payments', 'unique', 'payment_id',
    (SELECT count(*) FROM (SELECT payment_id FROM pay WHERE payment_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'fct_invoice_payments', 'not_null', 'payment_id', (SELECT count(*) FROM pay WHERE payment_id IS NULL)
  UNION ALL SELECT 'fct_invoice_payments', 'not_null', 'invoice_id', (SELECT count(*) FROM pay WHERE invoice_id IS NULL)
  UNION ALL SELECT 'fct_invoice_payments', 'relationships', 'invoice_id',
    (SELECT count(*) FROM pay p WHERE p.invoice_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM stg d WHERE d.invoice_id = p.invoice_id))
  UNION ALL SELECT 'fct_invoice_balance_history', 'unique', 'invoice_id+report_date',
    (SELECT count(*) FROM (SELECT g FROM hg WHERE g IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'fct_invoice_balance_history', 'not_null', 'invoice_id+report_date',
    (SELECT count(*) FROM hg WHERE g IS NULL)
  UNION ALL SELECT 'ar_aging_history', 'unique', 'customer_name+report_date',
    (SELECT count(*) FROM (SELECT g FROM rg WHERE g IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'ar_aging_history', 'not_null', 'customer_name+report_date',
    (SELECT count(*) FROM rg WHERE g IS NULL)
)
SELECT model, check_name, column_name, failures, failures = 0 AS passed FROM results"""

LOAD_RECEIPTS = """
SELECT 'invoices_v1' AS landing, load_suffix, count(*) AS rows_loaded, count(DISTINCT id) AS distinct_ids
FROM invoice_versions GROUP BY load_suffix
UNION ALL
SELECT 'invoices_v2', load_suffix, count(*), count(DISTINCT id) FROM invoice_versions_v2 GROUP BY load_suffix"""

LANDING_EXACT_DUPLICATES = """
SELECT id, load_suffix, modifiedDate, copies FROM (
  SELECT id, invoiceNumber, customerRef, issueDate, dueDate, modifiedDate, sourceModifiedDate,
    paidOnDate, totalAmount, amountDue, status, paymentAllocations, load_suffix, count(*) AS copies
  FROM invoice_versions
  GROUP BY id, invoiceNumber, customerRef, issueDate, dueDate, modifiedDate, sourceModifiedDate,
    paidOnDate, totalAmount, amountDue, status, paymentAllocations, load_suffix
) WHERE copies > 1"""

STALE_VERSION_REPLAYS = f"""WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_PRECEDENCE}) AS rn
  FROM invoice_versions WHERE id IS NOT NULL
),
kept AS (SELECT id, load_suffix AS kept_load_suffix, modifiedDate AS kept_modified FROM ranked WHERE rn = 1),
newest AS (
  SELECT id, max(modifiedDate) AS newest_modified,
    arg_max(load_suffix, modifiedDate || '|' || load_suffix) AS newest_load_suffix
  FROM invoice_versions WHERE id IS NOT NULL AND modifiedDate IS NOT NULL GROUP BY id
)
SELECT k.id AS invoice_id, kept_load_suffix, kept_modified, newest_modified, newest_load_suffix
FROM kept k JOIN newest n ON n.id = k.id
WHERE k.kept_modified IS NULL OR n.newest_modified > k.kept_modified"""

VERSION_ARRIVAL_LAG = """
WITH l AS (
  SELECT load_suffix,
    CAST(strptime(substr(load_suffix, 1, 10), '%Y_%m_%d') AS DATE)
      - TRY_CAST(substr(modifiedDate, 1, 10) AS DATE) AS lag
  FROM invoice_versions
)
SELECT load_suffix, count(*) AS rows, count(lag) AS dated_rows, count(*) FILTER (WHERE lag > 7) AS late_rows,
  CAST(max(lag) AS INTEGER) AS max_lag_days
FROM l GROUP BY load_suffix"""

_ASC = _PRECEDENCE.replace("DESC NULLS LAST", "ASC NULLS FIRST").replace(" DESC,", " ASC,")

INVOICE_VERSION_HISTORY = f"""WITH d AS (
  SELECT DISTINCT id, invoiceNumber, customerRef, issueDate, dueDate, modifiedDate, sourceModifiedDate,
    paidOnDate, totalAmount, amountDue, status, paymentAllocations, load_suffix
  FROM invoice_versions WHERE id IS NOT NULL
),
v AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY id ORDER BY {_ASC}) AS INTEGER) AS version_number,
    lead(load_suffix) OVER (PARTITION BY id ORDER BY {_ASC}) AS current_until
  FROM d
)
SELECT id AS invoice_id, version_number, load_suffix AS current_from, current_until, modifiedDate,
  totalAmount AS total,
  CAST(coalesce(list_sum(list_transform(list_filter(paymentAllocations,
    lambda a: a.payment IS NOT NULL AND a.payment.id IS NOT NULL),
    lambda a: coalesce(a.payment.totalAmount, 0))), 0) AS DECIMAL(38, 9)) AS paid_total,
  current_until IS NULL AS is_current
FROM v"""

# Field-level changes between consecutive distinct snapshots of each invoice:
# each later snapshot joined to the one before it, one branch per tracked field.
_TRACKED = [
    ("invoice_number", "{}.invoiceNumber"),
    ("customer_id", "{}.customerRef.id"),
    ("customer_name", "{}.customerRef.companyName"),
    ("issue_date", "{}.issueDate"),
    ("due_date", "{}.dueDate"),
    ("total", "CAST({}.totalAmount AS VARCHAR)"),
    ("amount_due", "CAST({}.amountDue AS VARCHAR)"),
    ("status", "{}.status"),
    ("paid_on_date", "{}.paidOnDate"),
    ("paid_total", "CAST({}.paid_total AS VARCHAR)"),
]

INVOICE_FIELD_CHANGES = f"""WITH d AS (
  SELECT DISTINCT id, invoiceNumber, customerRef, issueDate, dueDate, modifiedDate, sourceModifiedDate,
    paidOnDate, totalAmount, amountDue, status, paymentAllocations, load_suffix
  FROM invoice_versions WHERE id IS NOT NULL
),
v AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY id ORDER BY {_ASC}) AS INTEGER) AS version_number,
    CAST(coalesce(list_sum(list_transform(list_filter(paymentAllocations,
      lambda a: a.payment IS NOT NULL AND a.payment.id IS NOT NULL),
      lambda a: coalesce(a.payment.totalAmount, 0))), 0) AS DECIMAL(38, 9)) AS paid_total
  FROM d
),
pairs AS (
  SELECT o.*, n.id AS n_id, n.version_number AS n_version, n.load_suffix AS n_load,
    n.invoiceNumber AS n_invoiceNumber, n.customerRef AS n_customerRef, n.issueDate AS n_issueDate,
    n.dueDate AS n_dueDate, n.totalAmount AS n_totalAmount, n.amountDue AS n_amountDue,
    n.status AS n_status, n.paidOnDate AS n_paidOnDate, n.paid_total AS n_paid_total
  FROM v o JOIN v n ON n.id = o.id AND n.version_number = o.version_number + 1
)
""" + "\nUNION ALL\n".join(
    f"SELECT n_id AS invoice_id, n_version AS version_number, n_load AS changed_at, "
    f"'{name}' AS field, {expr.format('pairs')} AS old_value, "
    f"{expr.format('pairs').replace('pairs.', 'pairs.n_')} AS new_value "
    f"FROM pairs WHERE {expr.format('pairs')} IS DISTINCT FROM "
    f"{expr.format('pairs').replace('pairs.', 'pairs.n_')}"
    for name, expr in _TRACKED
)

_MONTH_CUTOFF = (
    "(SELECT strftime(date_trunc('month', CAST(strptime(substr(max(load_suffix), 1, 10), '%Y_%m_%d') AS DATE))"
    " - INTERVAL 1 DAY, '%Y_%m_%d') || '_23_59_59' FROM invoice_versions)"
)

STG_INVOICES_AS_OF_LOAD = (
    f"WITH {_stg(f'(SELECT * FROM invoice_versions WHERE load_suffix <= {_MONTH_CUTOFF})')} "
    f"SELECT {_STG_COLUMNS} FROM stg"
)

def _report_between(bound: str) -> str:
    """The aging report at the whole table's ``as_of`` over batches up to ``bound``."""
    source = f"(SELECT * FROM invoice_versions WHERE load_suffix <= {bound})"
    return f"{_base(source)}, {_report()} SELECT {_REPORT_COLUMNS} FROM report"


_BUCKET_PAIRS = [
    ("AR_current", "current"), ("AR_0_30", "0_30"), ("AR_31_60", "31_60"), ("AR_61plus", "61plus")
]

AR_RESTATEMENT_BETWEEN_LOADS = f"""
WITH a AS ({_report_between(_MONTH_CUTOFF)}),
b AS ({_report_between("(SELECT max(load_suffix) FROM invoice_versions)")})
SELECT coalesce(a.report_date, b.report_date) AS report_date,
  coalesce(a.customer_name, b.customer_name) AS customer_name,
  {", ".join(f"a.{c} AS before_{n}" for c, n in _BUCKET_PAIRS)},
  {", ".join(f"b.{c} AS after_{n}" for c, n in _BUCKET_PAIRS)}
FROM a FULL OUTER JOIN b
  ON a.report_date = b.report_date AND a.customer_name IS NOT DISTINCT FROM b.customer_name
WHERE a.report_date IS NULL OR b.report_date IS NULL
  OR {" OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c, _ in _BUCKET_PAIRS)}"""

_UNION = """(
  SELECT id, invoiceNumber, customerRef, issueDate, dueDate, modifiedDate, sourceModifiedDate,
    paidOnDate, totalAmount, amountDue, status, paymentAllocations, load_suffix, 'v1' AS schema_version
  FROM invoice_versions
  UNION ALL
  SELECT id, invoiceNumber,
    CASE WHEN customerId IS NULL AND customerName IS NULL THEN NULL
      ELSE {'id': customerId, 'companyName': customerName} END,
    issueDate, dueDate, modifiedDate, sourceModifiedDate, paidOnDate, totalAmount, amountDue,
    status, paymentAllocations, load_suffix, 'v2'
  FROM invoice_versions_v2
)"""

UNION_SCHEMA_VERSIONS = f"SELECT * FROM {_UNION}"

STG_INVOICES_ALL_VERSIONS = f"WITH {_stg(_UNION)} SELECT {_STG_COLUMNS} FROM stg"

_AS_OF_BOTH = (
    "(SELECT CAST(strptime(substr(max(load_suffix), 1, 10), '%Y_%m_%d') AS DATE) AS as_of FROM "
    "(SELECT load_suffix FROM invoice_versions UNION ALL SELECT load_suffix FROM invoice_versions_v2))"
)

AR_AGING_HISTORY_ALL_VERSIONS = (
    f"{_base(_UNION, _AS_OF_BOTH)}, {_report()} SELECT {_REPORT_COLUMNS} FROM report"
)

STREAMING_LATEST_INVOICE_STATE = STG_INVOICES

STREAMING_CUSTOMER_OUTSTANDING = f"""{_base()}
SELECT customer_name, CAST(sum(invoice_amount_outstanding) AS DECIMAL(38, 9)) AS outstanding,
  count(*) AS invoices
FROM hist, params WHERE hist.report_date = params.as_of GROUP BY customer_name"""

INCREMENTAL_STG_MERGE = STG_INVOICES

INCREMENTAL_AGING_REFRESH = (
    f"WITH {_stg()}, {_PAY}, {_hist(_as_of())}, {_report()} SELECT {_REPORT_COLUMNS} FROM report"
)


# Delivered documents.  JSON numbers are BIGINT, UBIGINT, HUGEINT or DOUBLE
# to DuckDB; text values are VARCHAR and JSON null is NULL.

_V1_KEYS = (
    "['id', 'invoiceNumber', 'customerRef', 'issueDate', 'dueDate', 'modifiedDate', "
    "'sourceModifiedDate', 'paidOnDate', 'totalAmount', 'amountDue', 'status', 'paymentAllocations']"
)
_V2_KEYS = (
    "['id', 'invoiceNumber', 'customerId', 'customerName', 'issueDate', 'dueDate', 'modifiedDate', "
    "'sourceModifiedDate', 'paidOnDate', 'totalAmount', 'amountDue', 'status', 'paymentAllocations']"
)
_NUM = "('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')"


def _text_ok(path: str) -> str:
    return f"coalesce(json_type(r, '{path}'), 'NULL') IN ('NULL', 'VARCHAR')"


def _num_ok(path: str) -> str:
    return f"coalesce(json_type(r, '{path}'), 'NULL') IN ('NULL', {_NUM[1:-1]})"


_TEXT_V1 = ["id", "invoiceNumber", "issueDate", "dueDate", "modifiedDate", "sourceModifiedDate", "paidOnDate", "status"]

_ALLOC_UNKNOWN = """coalesce(list_bool_or(list_transform(json_extract(r, '$.paymentAllocations[*]'),
    lambda a: len(list_filter(coalesce(json_keys(a), []), lambda k: k <> 'payment')) > 0
      OR len(list_filter(coalesce(json_keys(a, '$.payment'), []),
        lambda k: NOT list_contains(['id', 'paidOnDate', 'totalAmount'], k))) > 0)), false)"""

_ALLOC_BAD = f"""coalesce(list_bool_or(list_transform(json_extract(r, '$.paymentAllocations[*]'),
    lambda a: NOT (json_type(a) = 'NULL' OR (json_type(a) = 'OBJECT' AND (
      coalesce(json_type(a, '$.payment'), 'NULL') = 'NULL' OR (json_type(a, '$.payment') = 'OBJECT'
        AND coalesce(json_type(a, '$.payment.id'), 'NULL') IN ('NULL', 'VARCHAR')
        AND coalesce(json_type(a, '$.payment.paidOnDate'), 'NULL') IN ('NULL', 'VARCHAR')
        AND coalesce(json_type(a, '$.payment.totalAmount'), 'NULL') IN ('NULL', {_NUM[1:-1]}))))))), false)"""


def _record_flags() -> str:
    v1_text = " AND ".join(_text_ok(f"$.{f}") for f in _TEXT_V1)
    v2_text = " AND ".join(_text_ok(f"$.{f}") for f in _TEXT_V1 + ["customerId", "customerName"])
    amounts = f"{_num_ok('$.totalAmount')} AND {_num_ok('$.amountDue')}"
    customer = (
        "(coalesce(json_type(r, '$.customerRef'), 'NULL') = 'NULL' OR (json_type(r, '$.customerRef') = 'OBJECT'"
        f" AND {_text_ok('$.customerRef.id')} AND {_text_ok('$.customerRef.companyName')}))"
    )
    allocs = "coalesce(json_type(r, '$.paymentAllocations'), 'NULL') IN ('NULL', 'ARRAY')"
    return f"""
docs AS (
  SELECT *, json_valid(content) AS parses,
    CASE WHEN json_valid(content) THEN json_type(content) END AS top_type,
    CASE WHEN json_valid(content) THEN json_type(content, '$.results') END AS results_type
  FROM invoice_files
),
records AS (
  SELECT file_id, schema_name, r.i AS position,
    json_extract(content, '$.results[' || r.i || ']') AS r
  FROM docs, range(CAST(CASE WHEN parses AND top_type = 'OBJECT' AND results_type = 'ARRAY'
    THEN json_array_length(content, '$.results') ELSE 0 END AS BIGINT)) AS r(i)
),
flags AS (
  SELECT file_id,
    bool_or(CASE schema_name
      WHEN 'v1' THEN len(list_filter(coalesce(json_keys(r), []), lambda k: NOT list_contains({_V1_KEYS}, k))) > 0
        OR len(list_filter(coalesce(json_keys(r, '$.customerRef'), []),
          lambda k: NOT list_contains(['id', 'companyName'], k))) > 0 OR {_ALLOC_UNKNOWN}
      ELSE len(list_filter(coalesce(json_keys(r), []), lambda k: NOT list_contains({_V2_KEYS}, k))) > 0
        OR {_ALLOC_UNKNOWN} END) AS unknown_field,
    bool_or(NOT (json_type(r) = 'OBJECT' AND {amounts} AND {allocs} AND NOT {_ALLOC_BAD} AND CASE schema_name
      WHEN 'v1' THEN {v1_text} AND {customer} ELSE {v2_text} END)) AS bad_value
  FROM records GROUP BY file_id
),
checked AS (
  SELECT d.*, CASE
    WHEN schema_name NOT IN ('v1', 'v2') THEN 'unknown_schema'
    WHEN NOT parses OR top_type IS DISTINCT FROM 'OBJECT' THEN 'malformed_json'
    WHEN results_type IS DISTINCT FROM 'ARRAY' THEN 'missing_results'
    WHEN coalesce(f.unknown_field, false) THEN 'unknown_field'
    WHEN coalesce(f.bad_value, false) THEN 'bad_value' END AS reason,
    CASE WHEN parses AND top_type = 'OBJECT' AND results_type = 'ARRAY'
      THEN CAST(json_array_length(content, '$.results') AS INTEGER) END AS record_count
  FROM docs d LEFT JOIN flags f ON f.file_id = d.file_id
)"""


VALIDATE_INVOICE_FILES = f"""WITH {_record_flags()}
SELECT file_id, schema_name, reason IS NULL AS valid, reason, record_count FROM checked"""

READ_INVOICE_ENVELOPES = f"""WITH {_record_flags()}
SELECT file_id, CAST(position AS INTEGER) AS position,
  json_extract_string(r, '$.id') AS id, json_extract_string(r, '$.invoiceNumber') AS invoiceNumber,
  coalesce(json_extract_string(r, '$.customerRef.id'), json_extract_string(r, '$.customerId')) AS customer_id,
  coalesce(json_extract_string(r, '$.customerRef.companyName'), json_extract_string(r, '$.customerName')) AS customer_name,
  json_extract_string(r, '$.issueDate') AS issueDate, json_extract_string(r, '$.dueDate') AS dueDate,
  json_extract_string(r, '$.modifiedDate') AS modifiedDate,
  CASE WHEN json_type(r, '$.totalAmount') IN {_NUM}
    THEN CAST(json_extract_string(r, '$.totalAmount') AS DECIMAL(38, 9)) END AS totalAmount,
  CASE WHEN json_type(r, '$.amountDue') IN {_NUM}
    THEN CAST(json_extract_string(r, '$.amountDue') AS DECIMAL(38, 9)) END AS amountDue,
  json_extract_string(r, '$.status') AS status,
  CASE WHEN json_type(r, '$.paymentAllocations') = 'ARRAY'
    THEN CAST(json_array_length(r, '$.paymentAllocations') AS INTEGER) END AS allocation_count
FROM records"""


def _typed(version: str) -> str:
    def amount(path: str) -> str:
        return f"CAST(json_extract_string(r, '{path}') AS DECIMAL(38, 9))"

    if version == "v1":
        customer = (
            "CASE WHEN json_type(r, '$.customerRef') = 'OBJECT' THEN {'id': json_extract_string(r, '$.customerRef.id'), "
            "'companyName': json_extract_string(r, '$.customerRef.companyName')} END AS customerRef"
        )
    else:
        customer = (
            "json_extract_string(r, '$.customerId') AS customerId, "
            "json_extract_string(r, '$.customerName') AS customerName"
        )
    allocs = f"""CASE WHEN json_type(r, '$.paymentAllocations') IS NULL
      THEN CAST([] AS STRUCT(payment STRUCT(id VARCHAR, paidOnDate VARCHAR, totalAmount DECIMAL(38, 9)))[])
    WHEN json_type(r, '$.paymentAllocations') = 'NULL' THEN NULL
    ELSE list_transform(json_extract(r, '$.paymentAllocations[*]'), lambda a:
      CASE WHEN json_type(a) = 'NULL' THEN NULL ELSE {{'payment':
        CASE WHEN json_type(a, '$.payment') = 'OBJECT' THEN {{'id': json_extract_string(a, '$.payment.id'),
          'paidOnDate': json_extract_string(a, '$.payment.paidOnDate'),
          'totalAmount': CAST(json_extract_string(a, '$.payment.totalAmount') AS DECIMAL(38, 9))}} END}} END) END"""
    return f"""
SELECT json_extract_string(r, '$.id') AS id, json_extract_string(r, '$.invoiceNumber') AS invoiceNumber,
  {customer},
  json_extract_string(r, '$.issueDate') AS issueDate, json_extract_string(r, '$.dueDate') AS dueDate,
  json_extract_string(r, '$.modifiedDate') AS modifiedDate,
  json_extract_string(r, '$.sourceModifiedDate') AS sourceModifiedDate,
  json_extract_string(r, '$.paidOnDate') AS paidOnDate,
  {amount('$.totalAmount')} AS totalAmount, {amount('$.amountDue')} AS amountDue,
  json_extract_string(r, '$.status') AS status,
  {allocs} AS paymentAllocations,
  strftime(timezone('UTC', c.arrived_at), '%Y_%m_%d_%H_%M_%S') AS load_suffix
FROM records x JOIN checked c ON c.file_id = x.file_id
WHERE c.reason IS NULL AND c.schema_name = '{version}'"""


INGEST_INVOICE_FILES = f"WITH {_record_flags()} {_typed('v1')}"

STREAM_INGEST_INVOICE_FILES = INGEST_INVOICE_FILES

_LANDED = f"""(
  SELECT *, 'v1' AS schema_version FROM ({_typed('v1')})
  UNION ALL
  SELECT id, invoiceNumber,
    CASE WHEN customerId IS NULL AND customerName IS NULL THEN NULL
      ELSE {{'id': customerId, 'companyName': customerName}} END,
    issueDate, dueDate, modifiedDate, sourceModifiedDate, paidOnDate, totalAmount, amountDue,
    status, paymentAllocations, load_suffix, 'v2' FROM ({_typed('v2')})
)"""

FILES_TO_AGING_REPORT = (
    f"WITH {_record_flags()}, landed AS {_LANDED}, {_stg('landed')}, {_PAY}, "
    f"{_hist(_as_of('landed'))}, {_report()} SELECT {_REPORT_COLUMNS} FROM report"
)


def _object_rows() -> str:
    return f"""{_base()}, {_report()},
failed AS (
  SELECT
    (SELECT count(*) FROM stg WHERE invoice_id IS NULL) > 0
      OR (SELECT count(*) FROM (SELECT invoice_id FROM stg WHERE invoice_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) > 0
      AS stg_failed,
    (SELECT count(*) FROM pay WHERE payment_id IS NULL OR invoice_id IS NULL) > 0
      OR (SELECT count(*) FROM (SELECT payment_id FROM pay WHERE payment_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) > 0
      AS pay_failed,
    (SELECT count(*) FROM (SELECT invoice_id || strftime(report_date, '%Y-%m-%d') AS g FROM hist) WHERE g IS NULL) > 0
      OR (SELECT count(*) FROM (SELECT invoice_id, report_date FROM hist WHERE invoice_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1)) > 0
      AS hist_failed
)
SELECT 'stg_invoices' AS object, 'staging' AS layer, (SELECT count(*) FROM stg) AS row_count
UNION ALL SELECT 'dim_invoices', 'marts', (SELECT count(*) FROM stg) FROM failed WHERE NOT stg_failed
UNION ALL SELECT 'fct_invoice_payments', 'marts', (SELECT count(*) FROM pay) FROM failed WHERE NOT stg_failed
UNION ALL SELECT 'fct_invoice_balance_history', 'marts', (SELECT count(*) FROM hist) FROM failed
  WHERE NOT stg_failed AND NOT pay_failed
UNION ALL SELECT 'ar_aging_history', 'reporting', (SELECT count(*) FROM report) FROM failed
  WHERE NOT stg_failed AND NOT pay_failed AND NOT hist_failed"""


BUILD_WAREHOUSE = _object_rows()


_TERMS_AT = """(SELECT arg_max(row(t.{value}), row(t.valid_from, t.terms_id)) FROM customer_terms t
    WHERE t.customer_id = {row}.customer_id AND t.valid_from <= {row}.{day})"""

# Due dates moved to those agreed, in front of the history that the report sums up.
_AGREED = f"""moved AS (
  SELECT * REPLACE (coalesce(invoice_issue_date
    + struct_extract({_TERMS_AT.format(value="payment_days", row="stg", day="invoice_issue_date")}, 1),
    invoice_due_date) AS invoice_due_date) FROM stg
)"""

AR_AGING_AGREED_TERMS = (
    f"WITH {_stg()}, {_PAY}, {_AGREED}, {_hist(_as_of()).replace('FROM stg s', 'FROM moved s')}, "
    f"{_report('customer_id', True)} SELECT report_date, customer_id, AR_current, AR_0_30, AR_31_60, AR_61plus FROM report"
)

CREDIT_LIMIT_BREACHES = f"""{_base()},
exposure AS (
  SELECT customer_id, report_date, sum(invoice_amount_outstanding) AS exposure
  FROM hist WHERE customer_id IS NOT NULL GROUP BY ALL
),
limited AS (
  SELECT *, struct_extract({_TERMS_AT.format(value="credit_limit", row="exposure", day="report_date")}, 1) AS credit_limit
  FROM exposure
),
breach AS (
  SELECT *, report_date - CAST(row_number() OVER (PARTITION BY customer_id ORDER BY report_date) AS INTEGER) AS run
  FROM limited WHERE exposure > credit_limit
)
SELECT customer_id, min(report_date) AS over_from, max(report_date) AS over_until, count(*) AS days,
  CAST(max(exposure) AS DECIMAL(38, 9)) AS peak_exposure,
  CAST(max(exposure - credit_limit) AS DECIMAL(38, 9)) AS peak_excess
FROM breach GROUP BY customer_id, run"""

# Each credit and debt covers a stretch of its customer's line; overlaps are what a credit pays of a debt.
CREDIT_NETTING_PROPOSAL = f"""{_base()},
open_items AS (
  SELECT hist.*, invoice_amount_outstanding AS owed FROM hist, params
  WHERE report_date = params.as_of AND customer_id IS NOT NULL
),
credits AS (
  SELECT customer_id, invoice_id, -owed AS amount, sum(-owed) OVER (PARTITION BY customer_id
    ORDER BY invoice_issue_date NULLS LAST, invoice_id NULLS LAST ROWS UNBOUNDED PRECEDING) AS upto
  FROM open_items WHERE owed < 0
),
debts AS (
  SELECT customer_id, invoice_id, owed AS amount, sum(owed) OVER (PARTITION BY customer_id
    ORDER BY invoice_due_date NULLS LAST, invoice_id NULLS LAST ROWS UNBOUNDED PRECEDING) AS upto
  FROM open_items WHERE owed > 0
)
SELECT params.as_of AS report_date, c.customer_id, c.invoice_id AS credit_invoice_id, d.invoice_id AS debt_invoice_id,
  CAST(least(c.upto, d.upto) - greatest(c.upto - c.amount, d.upto - d.amount) AS DECIMAL(38, 9)) AS amount
FROM params, credits c JOIN debts d ON c.customer_id = d.customer_id
  AND least(c.upto, d.upto) > greatest(c.upto - c.amount, d.upto - d.amount)"""

CUSTOMER_ACCOUNT_LEDGER = f"""{_base()},
first_paid AS (SELECT invoice_id, min(payment_date) AS first_paid FROM pay GROUP BY invoice_id),
posted AS (
  SELECT customer_id, invoice_issue_date + 1 AS posting_date, 'invoice' AS kind, invoice_id, NULL AS payment_id, total AS amount
  FROM inv
  UNION ALL
  SELECT inv.customer_id, greatest(coalesce(payment_date, first_paid), invoice_issue_date + 1), 'payment', inv.invoice_id,
    payment_id, -coalesce(payment_amount, 0)
  FROM params, inv JOIN pay USING (invoice_id) JOIN first_paid USING (invoice_id)
  WHERE coalesce(payment_date, first_paid) <= params.as_of
)
SELECT customer_id, row_number() OVER account AS posting_no, posting_date, kind, invoice_id, payment_id,
  CAST(amount AS DECIMAL(38, 9)) AS amount, CAST(sum(amount) OVER account AS DECIMAL(38, 9)) AS balance
FROM posted WINDOW account AS (PARTITION BY customer_id ORDER BY posting_date, kind, invoice_id NULLS FIRST,
  payment_id NULLS FIRST, amount ROWS UNBOUNDED PRECEDING)"""

DOUBTFUL_DEBT_ALLOWANCE = f"""{_base()},
aged AS (
  SELECT *, invoice_amount_outstanding AS owed, CASE WHEN report_date - invoice_due_date < 0 THEN 'AR_current'
    WHEN report_date - invoice_due_date <= 30 THEN 'AR_0_30' WHEN report_date - invoice_due_date <= 60 THEN 'AR_31_60'
    ELSE 'AR_61plus' END AS bucket
  FROM hist WHERE invoice_amount_outstanding > 0
),
rates AS (
  SELECT a.bucket, CAST(sum(greatest(least(h.invoice_amount_outstanding, a.owed), 0)) AS DOUBLE)
    / CAST(sum(a.owed) AS DOUBLE) AS loss_rate
  FROM aged a JOIN hist h ON h.invoice_id IS NOT DISTINCT FROM a.invoice_id AND h.report_date = a.report_date + 365
  WHERE a.report_date = last_day(a.report_date) GROUP BY a.bucket
)
SELECT report_date, customer_name, bucket, CAST(sum(owed) AS DECIMAL(38, 9)) AS outstanding, any_value(loss_rate) AS loss_rate,
  CAST(sum(owed) AS DOUBLE) * any_value(loss_rate) AS allowance
FROM params, aged LEFT JOIN rates USING (bucket) WHERE report_date = params.as_of
GROUP BY report_date, customer_name, bucket"""

# Every month ranks the snapshots that its close knew, and adds up what was owed before it and at its end.
MONTH_END_CLOSE = f"""WITH landed AS (SELECT * FROM {_UNION}),
months AS (
  SELECT CAST(m AS DATE) AS month, strftime(m + INTERVAL 1 MONTH + INTERVAL 5 DAY, '%Y_%m_%d') AS cutoff
  FROM (SELECT unnest(generate_series(strptime(substr(min(load_suffix), 1, 7), '%Y_%m') - INTERVAL 2 MONTH,
    strptime(substr(max(load_suffix), 1, 7), '%Y_%m'), INTERVAL 1 MONTH)) AS m FROM landed)
  WHERE cutoff <= (SELECT max(load_suffix) FROM landed)
),
known AS (
  SELECT month, landed.*, row_number() OVER (PARTITION BY month, id ORDER BY {_PRECEDENCE}) AS rn
  FROM months JOIN landed ON load_suffix < cutoff
),
inv AS (
  SELECT month, id, customerRef.companyName AS customer_name, TRY_CAST(substr(issueDate, 1, 10) AS DATE) AS issued,
    coalesce(totalAmount, 0) AS total, paymentAllocations
  FROM known WHERE rn = 1
),
pay AS (
  SELECT month, id, TRY_CAST(substr(u.a.payment.paidOnDate, 1, 10) AS DATE) AS paid_on, u.a.payment.totalAmount AS amount
  FROM inv, unnest(paymentAllocations) AS u(a) WHERE u.a.payment.id IS NOT NULL
),
days AS (
  SELECT month, month - 1 AS day, false AS at_end FROM months UNION ALL SELECT month, last_day(month), true FROM months
),
owed AS (
  SELECT inv.month, inv.customer_name, at_end, total - CASE WHEN count(*) FILTER (WHERE paid_on <= day) = 0 THEN 0
    ELSE coalesce(sum(amount) FILTER (WHERE paid_on <= day OR paid_on IS NULL), 0) END AS owed
  FROM inv JOIN days ON days.month = inv.month AND issued < day LEFT JOIN pay ON pay.month = inv.month AND pay.id = inv.id
  GROUP BY inv.month, inv.id, inv.customer_name, total, day, at_end
),
parts AS (
  SELECT month, customer_name, 0 AS opening, if(at_end, 0, owed) AS before, if(at_end, owed, 0) AS closing FROM owed
  UNION ALL
  SELECT CAST(month + INTERVAL 1 MONTH AS DATE), customer_name, owed, 0, 0 FROM owed
  WHERE at_end AND month < (SELECT max(month) FROM months)
),
sums AS (
  SELECT month, customer_name, sum(opening) AS opening, sum(before) AS before, sum(closing) AS closing
  FROM parts GROUP BY month, customer_name
)
SELECT month, customer_name, CAST(opening AS DECIMAL(38, 9)) AS opening, CAST(before - opening AS DECIMAL(38, 9)) AS restated,
  CAST(closing - before AS DECIMAL(38, 9)) AS activity, CAST(closing AS DECIMAL(38, 9)) AS closing
FROM sums WHERE opening <> 0 OR before <> 0 OR closing <> 0"""

_BUCKET = """CASE WHEN report_date - invoice_due_date < 0 THEN 'AR_current' WHEN report_date - invoice_due_date <= 30 THEN 'AR_0_30'
    WHEN report_date - invoice_due_date <= 60 THEN 'AR_31_60' ELSE 'AR_61plus' END"""

MATCH_UNIDENTIFIED_PAYMENTS = f"""{_base()},
el AS (
  SELECT s.invoice_id, s.customer_id, CAST(i.i AS INTEGER) AS position, s.payment_allocations[i.i + 1].payment AS p
  FROM stg s, range(CAST(coalesce(len(s.payment_allocations), 0) AS BIGINT)) AS i(i)
),
listed AS (
  SELECT *, TRY_CAST(substr(p.paidOnDate, 1, 10) AS DATE) AS payment_date, p.totalAmount AS amount
  FROM el WHERE p IS NOT NULL AND p.id IS NULL
)
SELECT l.invoice_id AS listed_invoice_id, l.position, h.invoice_id AS open_invoice_id, l.customer_id, l.payment_date, l.amount,
  l.invoice_id IS NOT DISTINCT FROM h.invoice_id AS same_invoice,
  count(*) OVER (PARTITION BY l.invoice_id, l.position) AS choices
FROM listed l, hist h, params
WHERE l.amount > 0 AND l.payment_date <= params.as_of AND h.report_date = params.as_of AND h.invoice_id IS NOT NULL
  AND l.customer_id = h.customer_id AND l.amount = h.invoice_amount_outstanding
  AND abs(l.payment_date - h.invoice_due_date) <= 30"""

REFUNDED_AND_REPAID_INVOICES = f"""{_base()},
daily AS (
  SELECT invoice_id, payment_date, sum(coalesce(payment_amount, 0)) AS amount
  FROM pay, params WHERE invoice_id IS NOT NULL AND payment_date <= params.as_of
  GROUP BY ALL HAVING amount <> 0
),
refunds AS (
  SELECT *, (SELECT max(p.payment_date) FROM daily p
    WHERE p.invoice_id = d.invoice_id AND p.amount > 0 AND p.payment_date < d.payment_date) AS last_receipt
  FROM daily d WHERE amount < 0
),
runs AS (
  SELECT invoice_id, min(payment_date) AS refund_from, max(payment_date) AS refund_until, -sum(amount) AS refunded
  FROM refunds WHERE last_receipt IS NOT NULL GROUP BY invoice_id, last_receipt
),
phases AS (
  SELECT r.*, (SELECT sum(b.amount) FROM daily b WHERE b.invoice_id = r.invoice_id AND b.payment_date < r.refund_from) AS paid_before,
    (SELECT sum(a.amount) FROM daily a WHERE a.invoice_id = r.invoice_id AND a.payment_date > r.refund_until
      AND NOT EXISTS (SELECT 1 FROM daily n WHERE n.invoice_id = r.invoice_id AND n.amount < 0
        AND n.payment_date > r.refund_until AND n.payment_date <= a.payment_date)) AS repaid
  FROM runs r
)
SELECT invoice_id, customer_name, refund_from, refund_until, paid_before, refunded, repaid
FROM phases JOIN stg USING (invoice_id) WHERE repaid IS NOT NULL"""

RECEIVABLES_SUBTOTALS_MONTHLY = f"""{_base()},
ends AS (
  SELECT CAST(date_trunc('month', report_date) AS DATE) AS month, customer_name, {_BUCKET} AS bucket, invoice_amount_outstanding AS owed
  FROM hist WHERE report_date = last_day(report_date) AND invoice_amount_outstanding <> 0
),
levels AS (
  SELECT month, 'customer_bucket' AS level, customer_name, bucket, owed, customer_name AS who FROM ends
  UNION ALL SELECT month, 'customer', customer_name, NULL, owed, customer_name FROM ends
  UNION ALL SELECT month, 'bucket', NULL, bucket, owed, customer_name FROM ends
  UNION ALL SELECT month, 'total', NULL, NULL, owed, customer_name FROM ends
)
SELECT month, level, customer_name, bucket, CAST(sum(owed) AS DECIMAL(38, 9)) AS outstanding, count(*) AS invoices,
  count(DISTINCT who) + max(CAST(who IS NULL AS INTEGER)) AS customers
FROM levels GROUP BY month, level, customer_name, bucket"""

COLLECTION_VINTAGES = f"""{_base()},
issued AS (
  SELECT CAST(date_trunc('month', invoice_issue_date) AS DATE) AS issue_month, count(*) AS invoices,
    CAST(sum(coalesce(invoice_amount_total, 0)) AS DECIMAL(38, 9)) AS billed
  FROM stg WHERE invoice_issue_date IS NOT NULL GROUP BY 1
),
ages AS (
  SELECT i.*, CAST(a.a AS INTEGER) AS age_months, last_day(CAST(issue_month + to_months(CAST(a.a AS INTEGER)) AS DATE)) AS day
  FROM issued i, range(600) AS a(a), params
  WHERE last_day(CAST(issue_month + to_months(CAST(a.a AS INTEGER)) AS DATE)) <= params.as_of
)
SELECT a.issue_month, a.age_months, a.invoices, a.billed,
  CAST(coalesce(sum(h.invoice_amount_paid_to_date), 0) AS DECIMAL(38, 9)) AS collected,
  CASE WHEN a.billed <> 0 THEN CAST(coalesce(sum(h.invoice_amount_paid_to_date), 0) AS DOUBLE) / CAST(a.billed AS DOUBLE) END AS collected_share
FROM ages a LEFT JOIN hist h ON h.report_date = a.day AND date_trunc('month', h.invoice_issue_date) = a.issue_month
GROUP BY a.issue_month, a.age_months, a.invoices, a.billed"""

OVERDUE_NOTICES = f"""{_base()},
open AS (
  SELECT *, {_BUCKET} AS bucket FROM hist
  WHERE invoice_due_date IS NOT NULL AND report_date >= invoice_due_date AND invoice_amount_outstanding > 0
)
SELECT min(report_date) AS notice_date, customer_id, customer_name, invoice_id, invoice_due_date, bucket,
  arg_min(invoice_amount_outstanding, report_date) AS outstanding
FROM open GROUP BY customer_id, customer_name, invoice_id, invoice_due_date, bucket"""

DIM_CUSTOMERS = f"""WITH named AS (
  SELECT customerRef.id AS customer_id, load_suffix, customerRef.companyName AS customer_name
  FROM {_UNION} WHERE customerRef.id IS NOT NULL AND customerRef.companyName IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customerRef.id, load_suffix
    ORDER BY modifiedDate DESC NULLS LAST, customerRef.companyName) = 1
),
renamed AS (
  SELECT *, coalesce(lag(customer_name) OVER w <> customer_name, true) AS starts
  FROM named WINDOW w AS (PARTITION BY customer_id ORDER BY load_suffix)
)
SELECT customer_id, customer_name, load_suffix AS valid_from,
  lead(load_suffix) OVER w AS valid_until, lead(load_suffix) OVER w IS NULL AS is_current
FROM renamed WHERE starts WINDOW w AS (PARTITION BY customer_id ORDER BY load_suffix)"""

UNPROCESSED_BATCHES = """SELECT DISTINCT 'invoices_v1' AS landing, load_suffix, 'new' AS status FROM invoice_versions
UNION ALL SELECT DISTINCT 'invoices_v2', load_suffix, 'new' FROM invoice_versions_v2"""

STREAM_REDELIVERY_ALERTS = """SELECT file_id, arrived_at, previous_file_id, previous_arrived_at
FROM (
  SELECT *, lag(file_id) OVER w AS previous_file_id, lag(arrived_at) OVER w AS previous_arrived_at
  FROM invoice_files WINDOW w AS (PARTITION BY content ORDER BY arrived_at, file_id)
)
WHERE arrived_at - previous_arrived_at <= INTERVAL 7 DAY"""

_LARGEST_BATCH = (
    "(SELECT load_suffix FROM invoice_versions GROUP BY load_suffix ORDER BY count(*) DESC, load_suffix DESC LIMIT 1)"
)


def _newest(source: str) -> str:
    return f"""(SELECT * FROM {source}
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY {_PRECEDENCE}) = 1)"""


WITHDRAW_BATCHES = f"""
WITH b AS {_newest("invoice_versions")},
a AS {_newest(f"(SELECT * FROM invoice_versions WHERE load_suffix <> {_LARGEST_BATCH})")}
SELECT b.id AS invoice_id, b.load_suffix AS withdrawn_from, a.load_suffix AS restored_from,
  b.modifiedDate AS modified_before, a.modifiedDate AS modified_after,
  b.totalAmount AS total_before, a.totalAmount AS total_after
FROM b LEFT JOIN a ON b.id IS NOT DISTINCT FROM a.id
WHERE b.load_suffix = {_LARGEST_BATCH}"""

_THIS_MONTH = "(SELECT substr(max(load_suffix), 1, 7) FROM invoice_versions)"

COMPACT_LANDING = f"""
SELECT * FROM invoice_versions WHERE load_suffix >= {_THIS_MONTH}
UNION ALL
SELECT DISTINCT * FROM (
  SELECT * FROM invoice_versions WHERE load_suffix < {_THIS_MONTH}
  QUALIFY rank() OVER (PARTITION BY id ORDER BY load_suffix DESC, modifiedDate DESC NULLS LAST) = 1)"""
