"""DuckDB SQL fragments shared by the ``*_SQL`` statements.

DuckDB divides decimals as doubles, so exact rounding is done here in 128-bit integers.
"""

from __future__ import annotations

from collections.abc import Mapping

RUN_TIME = "TIMESTAMP '2026-04-14 18:00:00'"
PRICES = ("open_price", "high_price", "low_price", "close_price")
BAR_VALUES = "open_price, high_price, low_price, close_price, volume"
MARGINS = "gross_margin, operating_margin, pretax_margin, aftertax_margin"
REVENUE_VALUES = "revenue, revenue_last_month, revenue_yoy, revenue_mom, revenue_ytd, revenue_ytd_yoy"
BY_STOCK = "(PARTITION BY stock_code ORDER BY trade_date)"
IS_ROC_MONTH = "regexp_full_match(year_month, '[0-9]{3}(0[1-9]|1[0-2])')"
IS_ISO_MONTH = "regexp_full_match(year_month, '[0-9]{4}-(0[1-9]|1[0-2])')"
IS_QUARTER = "fiscal_quarter IN ('Q1', 'Q2', 'Q3', 'Q4')"
MONTH_START = f"""
    CASE WHEN {IS_ROC_MONTH} THEN make_date(left(year_month, 3)::INT + 1911, right(year_month, 2)::INT, 1)
         WHEN {IS_ISO_MONTH} THEN make_date(left(year_month, 4)::INT, right(year_month, 2)::INT, 1) END"""


def cents_sql(amount: str) -> str:
    """Build an expression that converts a decimal with scale 2 to integer cents."""
    return f"(({amount})::DECIMAL(34,2) * 100)::HUGEINT"


def ratio_sql(
    numerator: str,
    denominator: str,
    precision: int,
    scale: int = 2,
    *,
    half_even: bool = False,
) -> str:
    """Build an expression for the ratio of two integers, rounded once; null on division by zero or overflow."""
    dividend = f"abs({numerator})::HUGEINT * {10**scale}"
    divisor = f"nullif(abs({denominator}), 0)::HUGEINT"
    magnitude = f"(2 * {dividend} + {divisor}) // (2 * {divisor})"
    if half_even:
        magnitude += f" - (2 * {dividend} % (4 * {divisor}) = {divisor})::INT"
    unscaled_value = (
        f"(sign({numerator}) * sign({denominator}) * ({magnitude}))::DECIMAL(32,0)"
    )
    return f"try_cast({unscaled_value} * {10**-scale:.{scale}f} AS DECIMAL({precision},{scale}))"


def percent(
    current: str, base: str, precision: int = 18, *, half_even: bool = False
) -> str:
    """Build an expression for the percent change between two decimals, rounded to two decimal places."""
    return ratio_sql(
        f"({cents_sql(current)} - {cents_sql(base)}) * 100",
        cents_sql(base),
        precision,
        half_even=half_even,
    )


def latest_per_key_sql(relation: str, key_columns: str) -> str:
    """Build a query for the latest row per key in feed order."""
    return f"""SELECT * FROM {relation}
               QUALIFY row_number() OVER (PARTITION BY {key_columns}
                                          ORDER BY fetched_at DESC, payload_id DESC, row_no DESC) = 1"""


def upsert_sql(
    table: str,
    batch: str,
    key_columns: str,
    update_columns: str,
    on_insert: Mapping[str, str],
) -> str:
    """Build a query for a table after an upsert that overwrites ``update_columns`` and sets the rest on insert only."""
    insert_only_exprs = ", ".join(
        f"if(old.stock_code IS NULL, {value}, old.{name}) AS {name}"
        for name, value in on_insert.items()
    )
    update_exprs = ", ".join(
        f"new.{name}" for name in f"{key_columns}, {update_columns}".split(", ")
    )
    return f"""SELECT * FROM {table} ANTI JOIN {batch} USING ({key_columns})
               UNION ALL BY NAME
               SELECT {update_exprs}, {insert_only_exprs} FROM {batch} new LEFT JOIN {table} old USING ({key_columns})"""


def daily_returns_sql(bars: str = "daily_kline") -> str:
    """Build a subquery for ``day_return`` and ``capped`` return on bars with a positive close and a previous close."""
    return f"""(
        SELECT *, {cents_sql("close_price")} / {cents_sql("previous_close")} - 1 AS day_return,
               greatest(-0.1, least(0.1, day_return)) AS capped
        FROM (SELECT *, lag(close_price) OVER {BY_STOCK} AS previous_close FROM {bars} WHERE close_price > 0)
        WHERE previous_close IS NOT NULL)"""


def leaderboard_sql(bars: str = "daily_kline") -> str:
    """Build a query for the gainer and loser leaderboards of every trade date."""
    return f"""
        SELECT trade_date, category,
               row_number() OVER (PARTITION BY trade_date, category
                   ORDER BY if(category = 'gainer', -change_percent, change_percent), stock_code)::INT AS board_rank,
               stock_code, coalesce(stock_name, stock_code) AS stock_name, change_percent,
               (close_price - previous_close)::DECIMAL(10,2) AS change_amount, close_price, volume
        FROM (SELECT *, {percent("close_price", "previous_close")} AS change_percent,
                     unnest(['gainer', 'loser']) AS category
              FROM {daily_returns_sql(bars)})
        LEFT JOIN stock_basic USING (stock_code)
        WHERE change_percent <> 0
        QUALIFY board_rank <= 50"""


def weighted_bars_sql(bars: str, members: str) -> str:
    """Build a query for volume-weighted bars per sector and date, with the summed ``close_value`` in cents."""
    weighted_prices = ", ".join(
        f"{ratio_sql(f'sum({cents_sql(f"b.{price}")} * b.volume)', 'sum(b.volume) * 100', 10)} AS {price}"
        for price in PRICES
    )
    return f"""
        SELECT m.sector_code, trade_date, {weighted_prices}, sum(b.volume)::BIGINT AS volume,
               sum(b.volume)::DECIMAL(20,2) AS amount, count(*) AS trades,
               sum({cents_sql("b.close_price")} * b.volume) AS close_value
        FROM {bars} b JOIN {members} m USING (stock_code)
        WHERE b.volume > 0
        GROUP BY m.sector_code, trade_date"""


def calendar_change_sql(weighted_bars: str) -> str:
    """Build a query adding the percent change from the previous calendar day to :func:`weighted_bars_sql` bars."""
    base_value = f"{cents_sql('before.close_price')} * s.volume"
    return f"""
        SELECT s.sector_code, s.trade_date, s.open_price, s.high_price, s.low_price, s.close_price, s.volume,
               {ratio_sql(f"(s.close_value - {base_value}) * 100", base_value, 18)} AS change_pct, s.amount, s.trades
        FROM {weighted_bars} s
        LEFT JOIN {weighted_bars} before ON before.sector_code = s.sector_code AND before.trade_date = s.trade_date - 1"""


SECTOR_MEMBERS = """(
    SELECT stock_code, min(sector_code) AS sector_code FROM stock_basic JOIN sectors ON industry = sector_name
    WHERE industry <> '' GROUP BY stock_code)"""

SECTOR_BARS = f"""
    sector_sums AS ({weighted_bars_sql("daily_kline", SECTOR_MEMBERS)}),
    sector_bars AS ({calendar_change_sql("sector_sums")})"""

GAP_DATES = """
    SELECT trade_date
    FROM (SELECT unnest(['2026-04-09', '2026-04-10', '2026-04-13', '2026-04-14'])::DATE AS trade_date)
    ANTI JOIN daily_kline USING (trade_date)"""


def round_half_even_sql(value: str, precision: int) -> str:
    """Build an expression that rounds a double's shortest decimal form half to even; null on NaN or overflow."""
    decimal_value = f"try_cast(({value})::VARCHAR AS DECIMAL(38,18))"
    rounded = f"round({decimal_value}, 2) - if(abs({decimal_value}) % 0.02 = 0.005, sign({decimal_value}) * 0.01, 0)"
    return f"try_cast({rounded} AS DECIMAL({precision},2))"


def index_bars_sql(end: str) -> str:
    """Build a query for the stored index bars plus those added by a backfill through ``end``."""
    rounded_prices = ", ".join(round_half_even_sql(price, 10) for price in PRICES)
    return f"""
        SELECT *, false AS is_new FROM us_index_kline
        UNION ALL
        SELECT symbol, quote_date, {rounded_prices}, coalesce(try_cast(trunc(volume) AS BIGINT), 0), true
        FROM (SELECT *, try_cast(regexp_extract(bar_time, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AS DATE) AS quote_date
              FROM index_quotes WHERE ticker IN ('^TWII', '^DJI', '^IXIC', '^SOX'))
        JOIN (SELECT symbol, max(trade_date) AS latest FROM us_index_kline GROUP BY symbol) ON ticker = '^' || symbol
        WHERE quote_date > latest AND quote_date <= {end}
        QUALIFY row_number() OVER (PARTITION BY symbol, quote_date ORDER BY quote_id) = 1"""
