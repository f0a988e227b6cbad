"""Reference SQL building blocks, written for DuckDB over the raw tables.

Each named query that has a reference statement composes it from these
common table expressions. They restate the cleaning and panel rules in plain
SQL, using lag *joins* where the Spark plans use windows, so the two
formulations are independent and a test can compare them row for row. The
statements expect the raw tables as views named ``trade_cells``,
``workbook_files``, ``capchg_cells``, ``stock_industry`` and
``industry_classes``.
"""

from __future__ import annotations

# A decimal number: sign, digits with optional fraction or a bare fraction, exponent.
NUMBER_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A Y-M-D date with four-digit year and one- or two-digit month and day.
DATE_RE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def _measure(col: str) -> str:
    return f"CASE WHEN {col} IS NULL OR trim({col}) = '' THEN 0.0 ELSE CAST(trim({col}) AS DOUBLE) END"


def _bad_number(col: str) -> str:
    return f"({col} IS NOT NULL AND trim({col}) <> '' AND NOT regexp_matches(trim({col}), '{NUMBER_RE}'))"


def _date(col: str) -> str:
    return (
        f"CASE WHEN regexp_matches(trim({col}), '{DATE_RE}') "
        f"THEN CAST(try_strptime(trim({col}), '%Y-%m-%d') AS DATE) END"
    )


def _number_or_null(col: str) -> str:
    return f"CASE WHEN regexp_matches(trim({col}), '{NUMBER_RE}') THEN CAST(trim({col}) AS DOUBLE) END"


READ_FILES = r"""
read_files AS (
  SELECT path, bytes, modified FROM workbook_files
  WHERE regexp_matches(path, '(^|/)LT[^/]*\.xlsx$')
    AND NOT regexp_matches(path, 'N[^/]*/')
)"""

CLASSIFIED = f"""
cells_read AS (
  SELECT t.*, coalesce(t.stkcd IN ('证券代码', '没有单位'), false) AS is_label, {_date('t.trddt')} AS d
  FROM trade_cells t
  WHERE t.path IN (SELECT path FROM read_files)
),
classified AS (
  SELECT *,
    CASE
      WHEN is_label THEN NULL
      WHEN stkcd IS NULL OR trim(stkcd) = '' THEN 'missing_code'
      WHEN d IS NULL THEN 'bad_date'
      WHEN {_bad_number('prccls')} OR {_bad_number('tolstknum')} OR {_bad_number('tolstknva')} THEN 'bad_number'
    END AS reason
  FROM cells_read
)"""

TRADES = f"""
trades AS (
  SELECT stkcd AS stock, d AS trade_date,
    {_measure('prccls')} AS price,
    {_measure('tolstknum')} AS volume,
    {_measure('tolstknva')} AS amount,
    trdsta, path, row_no,
    CAST(year(d) AS INTEGER) AS year,
    CAST(month(d) AS INTEGER) AS month,
    strftime(d, '%Y%m%d') AS date_key,
    CAST(year(d) * 100 + month(d) AS INTEGER) AS yearmon,
    loaded_at,
    (tolstknum IS NULL OR trim(tolstknum) = '' OR tolstknva IS NULL OR trim(tolstknva) = '') AS blank_measure
  FROM classified
  WHERE NOT is_label AND reason IS NULL
)"""

CHANGES = f"""
change_rows AS (
  SELECT c.*, {_date('c.shrchgdt')} AS d FROM capchg_cells c WHERE c.row_no >= 2
),
changes AS (
  SELECT stkcd AS stock, d AS change_date,
    {_number_or_null('nshra')} AS shares,
    {_number_or_null('nshrttl')} AS total_shares,
    path, row_no,
    CAST(year(d) * 100 + month(d) AS INTEGER) AS yearmon
  FROM change_rows
  WHERE stkcd IS NOT NULL AND trim(stkcd) <> '' AND d IS NOT NULL
)"""

LATEST = """
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY stock, trade_date ORDER BY loaded_at DESC, path DESC, row_no DESC) AS rn
    FROM trades
  ) WHERE rn = 1
)"""

MONTHLY = """
monthly AS (
  SELECT stock, yearmon,
    (yearmon // 100) * 12 + yearmon % 100 - 1 AS mi,
    count(*) AS n_rows, sum(volume) AS volume, sum(amount) AS amount,
    count(*) FILTER (WHERE volume = 0) AS zero_rows,
    stddev_samp(amount) AS sd_amount, stddev_samp(volume) AS sd_volume
  FROM trades GROUP BY stock, yearmon
)"""

AXES = """
obs_axis AS (
  SELECT yearmon, CAST(dense_rank() OVER (ORDER BY yearmon) - 1 AS INTEGER) AS month_id
  FROM (SELECT DISTINCT yearmon FROM changes)
),
cal_bounds AS (
  SELECT min(ym) AS lo, max(ym) AS hi
  FROM (SELECT yearmon AS ym FROM trades UNION ALL SELECT yearmon FROM changes)
),
cal_months AS (
  SELECT unnest(generate_series(make_date(lo // 100, lo % 100, 1), make_date(hi // 100, hi % 100, 1),
                                INTERVAL 1 MONTH)) AS m,
         make_date(lo // 100, lo % 100, 1) AS first_m
  FROM cal_bounds
),
cal_axis AS (
  SELECT CAST(year(m) * 100 + month(m) AS INTEGER) AS yearmon,
         CAST(datediff('month', first_m, m) AS INTEGER) AS month_id
  FROM cal_months
),
stocks AS (SELECT DISTINCT stock FROM changes),
cal_spine AS (
  SELECT s.stock, a.yearmon, a.month_id, (a.yearmon // 100) * 12 + a.yearmon % 100 - 1 AS mi
  FROM stocks s CROSS JOIN cal_axis a
),
obs_spine AS (
  SELECT s.stock, a.yearmon, a.month_id FROM stocks s CROSS JOIN obs_axis a
)"""

SHARES_IN_EFFECT = """
shares_eff AS (
  SELECT stock, yearmon, shares, as_of FROM (
    SELECT s.stock, s.yearmon, c.shares, c.change_date AS as_of,
      row_number() OVER (PARTITION BY s.stock, s.yearmon
                         ORDER BY c.change_date DESC, c.path DESC, c.row_no DESC) AS rn
    FROM cal_spine s
    LEFT JOIN changes c
      ON c.stock = s.stock AND c.shares IS NOT NULL
     AND c.change_date <= last_day(make_date(s.yearmon // 100, s.yearmon % 100, 1))
  ) WHERE rn = 1
)"""

FACTORS = """
factor_cells AS (
  SELECT s.stock, s.yearmon,
    CASE WHEN m2.n_rows > 0 AND m2.amount > 0 THEN ln(m2.amount) END AS dolvol,
    CASE WHEN e.shares IS NOT NULL AND e.shares <> 0
          AND coalesce(m1.n_rows, 0) + coalesce(m2.n_rows, 0) + coalesce(m3.n_rows, 0) > 0
         THEN (coalesce(m1.volume, 0) + coalesce(m2.volume, 0) + coalesce(m3.volume, 0)) / e.shares END AS turn,
    CAST(m1.zero_rows AS BIGINT) AS zero,
    m0.sd_amount AS std_dolvol,
    CASE WHEN e.shares IS NOT NULL AND e.shares <> 0 THEN m0.sd_volume / e.shares END AS std_turn
  FROM cal_spine s
  JOIN shares_eff e ON e.stock = s.stock AND e.yearmon = s.yearmon
  LEFT JOIN monthly m0 ON m0.stock = s.stock AND m0.mi = s.mi
  LEFT JOIN monthly m1 ON m1.stock = s.stock AND m1.mi = s.mi - 1
  LEFT JOIN monthly m2 ON m2.stock = s.stock AND m2.mi = s.mi - 2
  LEFT JOIN monthly m3 ON m3.stock = s.stock AND m3.mi = s.mi - 3
),
factor_panel AS (
  SELECT * FROM factor_cells
  WHERE coalesce(dolvol <> 0, false) OR coalesce(turn <> 0, false) OR coalesce(zero <> 0, false)
     OR coalesce(std_dolvol <> 0, false) OR coalesce(std_turn <> 0, false)
)"""

CODED = """
mo AS (SELECT m.*, a.month_id FROM monthly m JOIN obs_axis a ON a.yearmon = m.yearmon),
lif AS (
  SELECT stock, yearmon, coalesce(shares, 0.0) AS shares FROM (
    SELECT *, row_number() OVER (PARTITION BY stock, yearmon ORDER BY path DESC, row_no DESC) AS rn
    FROM changes
  ) WHERE rn = 1
),
coded_cells AS (
  SELECT s.stock, s.yearmon, s.month_id,
    coalesce(m1.volume, 0) AS volume_1, coalesce(m2.volume, 0) AS volume_2, coalesce(m3.volume, 0) AS volume_3,
    coalesce(l.shares, 0.0) AS shares,
    coalesce(m0.n_rows, 0) AS n, coalesce(m1.n_rows, 0) AS n_lag1, coalesce(m2.n_rows, 0) AS n_lag2,
    m0.sd_volume, m0.sd_amount
  FROM obs_spine s
  LEFT JOIN mo m0 ON m0.stock = s.stock AND m0.month_id = s.month_id
  LEFT JOIN mo m1 ON m1.stock = s.stock AND m1.month_id = s.month_id - 1
  LEFT JOIN mo m2 ON m2.stock = s.stock AND m2.month_id = s.month_id - 2
  LEFT JOIN mo m3 ON m3.stock = s.stock AND m3.month_id = s.month_id - 3
  LEFT JOIN lif l ON l.stock = s.stock AND l.yearmon = s.yearmon
),
coded_turn AS (
  SELECT *,
    CASE WHEN shares <> 0 THEN (volume_1 + volume_2 + volume_3) / shares
         WHEN volume_1 + volume_2 + volume_3 > 0 THEN CAST('inf' AS DOUBLE)
         WHEN volume_1 + volume_2 + volume_3 < 0 THEN CAST('-inf' AS DOUBLE)
         ELSE 0.0 END AS turn
  FROM coded_cells
),
axis_trades AS (SELECT t.*, a.month_id FROM trades t JOIN obs_axis a ON a.yearmon = t.yearmon)"""


def with_blocks(*blocks: str) -> str:
    """Join common table expressions into one WITH clause."""
    return "WITH " + ",".join(b.strip("\n") for b in blocks) + "\n"


BASE = (READ_FILES, CLASSIFIED, TRADES, CHANGES)
PANEL = BASE + (MONTHLY, AXES, SHARES_IN_EFFECT, FACTORS)
CODED_PANEL = BASE + (MONTHLY, AXES, CODED)
