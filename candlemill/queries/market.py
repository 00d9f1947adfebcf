"""Technical indicators and research queries over the full price and flow history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators import flows, indicators, leaderboard, research
from candlemill.queries import duckdb_parts as parts
from candlemill.queries.common import read, read_table
from candlemill.sources.tables import BARS, FLOWS, INDEX_BARS, STOCKS


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's daily advancers, decliners, new 52-week highs and lows, and advance-decline line."""
    return indicators.compute_market_breadth(*read(spark, data_dir, BARS, STOCKS))


MARKET_BREADTH_SQL = f"""
    WITH compared AS (
        SELECT stock_code, trade_date, close_price, lag(close_price) OVER {parts.BY_STOCK} AS previous,
               max(close_price) OVER year_before AS highest, min(close_price) OVER year_before AS lowest
        FROM daily_kline WHERE close_price > 0
        WINDOW year_before AS (PARTITION BY stock_code ORDER BY trade_date
                               RANGE BETWEEN INTERVAL 365 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)),
    counted AS (
        SELECT coalesce(market, 'unknown') AS market, trade_date,
               count(*) FILTER (close_price > previous) AS advancers,
               count(*) FILTER (close_price < previous) AS decliners,
               count(*) FILTER (close_price = previous) AS unchanged,
               count(*) FILTER (close_price > highest) AS new_highs, count(*) FILTER (close_price < lowest) AS new_lows
        FROM compared LEFT JOIN stock_basic USING (stock_code) WHERE previous IS NOT NULL GROUP BY ALL)
    SELECT *, sum(advancers - decliners) OVER (PARTITION BY market ORDER BY trade_date)::BIGINT AS ad_line
    FROM counted"""


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each stock's daily bars to weekly, monthly and quarterly bars."""
    return indicators.period_bars(read_table(spark, data_dir, BARS))


PERIOD_BARS_SQL = """
    SELECT stock_code, period_type, date_trunc(period_type, trade_date)::DATE AS period_start,
           first(open_price ORDER BY trade_date) AS open_price, max(high_price) AS high_price,
           min(low_price) AS low_price, last(close_price ORDER BY trade_date) AS close_price,
           sum(volume)::BIGINT AS volume, count(*) AS bars
    FROM (SELECT *, unnest(['week', 'month', 'quarter']) AS period_type FROM daily_kline WHERE close_price > 0)
    GROUP BY stock_code, period_type, period_start"""


def rolling_price_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages, rolling volatility and relative volume per stock and day."""
    return indicators.compute_rolling_indicators(read_table(spark, data_dir, BARS))


ROLLING_PRICE_INDICATORS_SQL = f"""
    SELECT stock_code, trade_date,
           if(n >= 5, avg(close_price) OVER (history ROWS 4 PRECEDING), NULL) AS sma_5,
           if(n >= 20, avg(close_price) OVER (history ROWS 19 PRECEDING), NULL) AS sma_20,
           if(n >= 60, avg(close_price) OVER (history ROWS 59 PRECEDING), NULL) AS sma_60,
           if(n >= 30, stddev_pop(change) OVER (history ROWS 28 PRECEDING), NULL) AS volatility_30,
           if(n > 20, volume / nullif(avg(volume) OVER (history ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING), 0), NULL)
               AS volume_ratio
    FROM (SELECT *, row_number() OVER {parts.BY_STOCK} AS n,
                 (close_price / lag(close_price) OVER {parts.BY_STOCK} - 1) * 100 AS change
          FROM daily_kline WHERE close_price > 0)
    WINDOW history AS {parts.BY_STOCK}"""


def ema_and_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages and the relative strength index over each stock's full history."""
    return indicators.compute_ema_and_rsi(read_table(spark, data_dir, BARS))


EMA_AND_RSI_SQL = f"""
    WITH RECURSIVE closes AS MATERIALIZED (
        SELECT stock_code, trade_date, close_price::DOUBLE AS close, row_number() OVER {parts.BY_STOCK} AS n
        FROM daily_kline WHERE close_price > 0),
    steps AS (
        SELECT *, close AS ema_12, close AS ema_26, 0::DOUBLE AS gain, 0::DOUBLE AS loss FROM closes WHERE n = 1
        UNION ALL
        SELECT c.*, ema_12 + (c.close - ema_12) * 2 / 13, ema_26 + (c.close - ema_26) * 2 / 27,
               (if(c.n <= 15, 14, 13) * gain + greatest(c.close - s.close, 0)) / 14,
               (if(c.n <= 15, 14, 13) * loss + greatest(s.close - c.close, 0)) / 14
        FROM steps s JOIN closes c ON c.stock_code = s.stock_code AND c.n = s.n + 1)
    SELECT stock_code, trade_date, ema_12, ema_26, if(n >= 15, 100 * gain / nullif(gain + loss, 0), NULL) AS rsi_14
    FROM steps"""


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's maximum drawdown with its peak, trough and recovery dates."""
    return indicators.max_drawdown(read_table(spark, data_dir, BARS))


MAX_DRAWDOWN_SQL = f"""
    WITH bars AS (SELECT *, max(close_price) OVER {parts.BY_STOCK} AS peak FROM daily_kline WHERE close_price > 0),
    troughs AS (
        SELECT stock_code, trade_date AS day, peak, -{parts.percent("close_price", "peak", 10)} AS drawdown_pct
        FROM bars
        QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY drawdown_pct DESC, trade_date) = 1)
    SELECT stock_code, drawdown_pct,
           min(trade_date) FILTER (drawdown_pct > 0 AND close_price = t.peak) AS peak_date,
           min(day) FILTER (drawdown_pct > 0) AS trough_date,
           min(trade_date) FILTER (drawdown_pct > 0 AND close_price >= t.peak AND trade_date > day) AS recovery_date
    FROM troughs t JOIN bars USING (stock_code)
    GROUP BY stock_code, drawdown_pct"""


def leaderboard_regulars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each stock's appearances and longest streak on the gainer and loser leaderboards."""
    return leaderboard.summarize_leaderboard_appearances(
        read_table(spark, data_dir, BARS)
    )


LEADERBOARD_REGULARS_SQL = f"""
    WITH days AS (SELECT DISTINCT trade_date, dense_rank() OVER (ORDER BY trade_date) AS day_no FROM daily_kline),
    listed AS (
        SELECT *, day_no - row_number() OVER (PARTITION BY stock_code, category ORDER BY day_no) AS run
        FROM ({parts.leaderboard_sql()}) JOIN days USING (trade_date))
    SELECT stock_code, category, count(*) AS appearances, min(board_rank) AS best_rank, max(trade_date) AS last_date,
           max(run_days)::INT AS longest_run
    FROM (SELECT *, count(*) OVER (PARTITION BY stock_code, category, run) AS run_days FROM listed)
    GROUP BY ALL"""


def index_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's beta, alpha and correlation against the domestic benchmark index."""
    return research.index_beta(*read(spark, data_dir, BARS, INDEX_BARS))


INDEX_BETA_SQL = f"""
    WITH closes AS (
        SELECT stock_code, trade_date, {parts.cents_sql("b.close_price")} AS close, {parts.cents_sql("i.close_price")} AS level
        FROM daily_kline b JOIN us_index_kline i USING (trade_date)
        WHERE symbol = 'TWII' AND b.close_price > 0 AND i.close_price > 0)
    SELECT stock_code, count(y) AS pairs, if(min(x) < max(x), regr_slope(y, x), NULL) AS beta,
           if(min(x) < max(x), regr_intercept(y, x), NULL) AS alpha,
           if(min(x) < max(x) AND min(y) < max(y), corr(y, x), NULL) AS correlation
    FROM (SELECT stock_code, close / lag(close) OVER {parts.BY_STOCK} - 1 AS y,
                 level / lag(level) OVER {parts.BY_STOCK} - 1 AS x FROM closes)
    GROUP BY stock_code HAVING pairs >= 30"""


def overnight_index_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each industry's daily return with each foreign index's previous-session return."""
    return research.compute_overnight_correlations(
        *read(spark, data_dir, BARS, STOCKS, INDEX_BARS)
    )


OVERNIGHT_INDEX_LEAD_SQL = f"""
    WITH industries AS (
        SELECT industry, trade_date, avg(day_return) AS y FROM {parts.daily_returns_sql()} JOIN stock_basic USING (stock_code)
        WHERE industry <> '' GROUP BY ALL),
    foreign_bars AS (SELECT *, symbol AS stock_code FROM us_index_kline WHERE symbol <> 'TWII'),
    paired AS (
        SELECT industry, symbol, y, day_return AS x
        FROM industries i JOIN {parts.daily_returns_sql("foreign_bars")} f
          ON f.trade_date BETWEEN i.trade_date - 5 AND i.trade_date - 1
        QUALIFY f.trade_date = max(f.trade_date) OVER (PARTITION BY industry, symbol, i.trade_date))
    SELECT industry, symbol, count(*) AS pairs, if(min(x) < max(x) AND min(y) < max(y), corr(y, x), NULL) AS correlation
    FROM paired GROUP BY ALL HAVING pairs >= 30"""


def momentum_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest momentum: compute the next-month return of each quintile of stocks ranked by three-month return."""
    return research.momentum_backtest(read_table(spark, data_dir, BARS))


MOMENTUM_BACKTEST_SQL = f"""
    WITH closes AS (
        SELECT stock_code, date_trunc('month', trade_date)::DATE AS month_start,
               arg_max(close_price, trade_date) AS close
        FROM daily_kline WHERE close_price > 0 GROUP BY ALL),
    entrants AS (
        SELECT c.stock_code, c.month_start, {parts.percent("c.close", "base.close")} AS signal,
               (after.close - c.close) / c.close * 100 AS outcome
        FROM closes c
        JOIN closes base ON base.stock_code = c.stock_code AND base.month_start = c.month_start - INTERVAL 3 MONTH
        LEFT JOIN closes after
               ON after.stock_code = c.stock_code AND after.month_start = c.month_start + INTERVAL 1 MONTH)
    SELECT month_start, quintile, count(*) AS stocks, count(outcome) AS held, avg(outcome) AS next_return_pct
    FROM (SELECT *, (5 * (row_number() OVER (PARTITION BY month_start ORDER BY signal, stock_code) - 1)
                     // count(*) OVER (PARTITION BY month_start) + 1)::INT AS quintile FROM entrants)
    GROUP BY ALL"""


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of daily returns per industry and month, including the lower tail."""
    return research.estimate_return_quantiles(*read(spark, data_dir, BARS, STOCKS))


def industry_flows_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate net institutional flows per industry and day, in shares and by value."""
    return flows.aggregate_industry_flows(*read(spark, data_dir, FLOWS, BARS, STOCKS))


INDUSTRY_FLOWS_DAILY_SQL = """
    SELECT *, sum(net_value) OVER (PARTITION BY industry ORDER BY trade_date) AS running_value
    FROM (SELECT coalesce(nullif(industry, ''), 'unknown') AS industry, trade_date, count(*) AS stocks,
                 coalesce(sum(foreign_buy), 0)::BIGINT AS foreign_net, coalesce(sum(trust_buy), 0)::BIGINT AS trust_net,
                 coalesce(sum(dealer_buy), 0)::BIGINT AS dealer_net,
                 coalesce(sum(total * close_price) FILTER (close_price > 0), 0) AS net_value
          FROM institutional_investors LEFT JOIN daily_kline USING (stock_code, trade_date)
          LEFT JOIN stock_basic USING (stock_code)
          GROUP BY ALL)"""


def foreign_buy_streaks(
    spark: SparkSession, data_dir: str, *, min_days: int = 5
) -> DataFrame:
    """Find streaks of consecutive trading days of net buying or net selling of a stock by foreign investors."""
    return flows.find_foreign_streaks(read_table(spark, data_dir, FLOWS), min_days)


FOREIGN_BUY_STREAKS_SQL = f"""
    WITH days AS (
        SELECT *, sign(foreign_buy) AS side, dense_rank() OVER (ORDER BY trade_date) AS day_no,
               max(trade_date) OVER () AS latest
        FROM institutional_investors),
    marked AS (
        SELECT *, (side = lag(side) OVER {parts.BY_STOCK} AND day_no = lag(day_no) OVER {parts.BY_STOCK} + 1)
                  IS NOT TRUE AS is_start
        FROM days)
    SELECT stock_code, min(trade_date) AS start_date, max(trade_date) AS end_date,
           if(side > 0, 'buy', 'sell') AS direction, count(*)::INT AS streak_days,
           sum(foreign_buy)::BIGINT AS net_shares, max(trade_date) = max(latest) AS is_open
    FROM (SELECT *, sum(is_start::INT) OVER {parts.BY_STOCK} AS streak FROM marked)
    WHERE side <> 0
    GROUP BY stock_code, streak, side HAVING count(*) >= 5"""
