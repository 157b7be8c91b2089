"""How visitors move through the site: broken links, the pages that clicks lead to, and the way to the checkout.

All reports start from ``page_requests``: each log line once, parsed first, so that only a few short
fields are shuffled. A page is a URL up to its first ``?``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.text import prefix_before
from tallyspark.plans._output import output_dir
from tallyspark.plans._sql import LOG_FIELDS as LOG_FIELDS_SQL
from tallyspark.sinks.reports import write_table
from tallyspark.sources.access_log import log_fields
from tallyspark.sources.tables import read_table
from tallyspark.streaming.weblog import event_time

SITE = "https://www.example.org"
LOOK_BACK_SECONDS = 1800


def timed_requests(lines: DataFrame) -> DataFrame:
    """``host``, ``url``, ``status``, ``referrer_token`` and event time ``at`` of every full request line, each position
    in a log file once."""
    full = log_fields(lines).where("n_tokens >= 10").select("file_name", "line_no", "host", "url", "status", "referrer_token", event_time().alias("at"))
    return full.where("at is not null").dropDuplicates(["file_name", "line_no"]).drop("file_name", "line_no")


def page_requests(lines: DataFrame, site: str = SITE) -> DataFrame:
    """``host``, ``at``, ``status``, ``page`` and ``referrer`` of every request. A referrer on the ``site`` itself is a page
    of it; one that is no web address is null."""
    token = F.col("referrer_token")
    address = F.when(token.rlike('^"https?://') & token.endswith('"'), prefix_before(F.btrim(token, F.lit('"')), "?"))
    referrer = F.when(address.startswith(f"{site}/"), F.substring(address, len(site) + 1, 1 << 30)).otherwise(address)
    return timed_requests(lines).select("host", "at", "status", prefix_before("url", "?").alias("page"), referrer.alias("referrer"))


def broken_link_sources(lines: DataFrame, site: str = SITE, look_back: int = LOOK_BACK_SECONDS) -> DataFrame:
    """Pages that led to missing pages: the referrer of each 404 request or, without one, the page that the same host had
    open before it, at most ``look_back`` seconds earlier.

    Time is cut into slots as long as the look-back, and each page view is sent to its own slot and the next. So a request
    finds its page within one slot, and a crawler's requests are spread over as many tasks as it has slots."""
    requests = page_requests(lines, site)
    slot = F.floor(F.unix_seconds("at") / look_back)
    missing = requests.where("status = '404'")
    known = missing.where("referrer is not null").select("page", F.col("referrer").alias("source"), F.lit(1).alias("referred"))
    # a failed request comes before the views of the same moment, which are not earlier
    asking = missing.where("referrer is null").select("host", slot.alias("slot"), "at", F.lit(0).alias("is_view"), "page")
    views = (requests.where("status in ('200', '304')").groupBy("host", "at").agg(F.min("page").alias("page"))
             .select("host", F.explode(F.array(slot, slot + 1)).alias("slot"), "at", F.lit(1).alias("is_view"), "page"))
    so_far = Window.partitionBy("host", "slot").orderBy("at", "is_view").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = F.last(F.when(F.col("is_view") == 1, F.struct("at", "page")), ignorenulls=True).over(so_far)
    found = asking.unionByName(views).withColumn("last", last).where("is_view = 0")
    recent = F.when(F.unix_micros("at") - F.unix_micros("last.at") <= look_back * 1_000_000, F.col("last.page"))
    every = known.unionByName(found.select("page", recent.alias("source"), F.lit(0).alias("referred")))
    return every.groupBy(F.col("page").alias("missing_page"), F.col("source").alias("source_page")).agg(
        F.count("*").alias("n_requests"), F.sum("referred").alias("n_referred"))


def checkout_funnel(lines: DataFrame, pause: str = "30 minutes") -> DataFrame:
    """By month of their start: visits, and how many saw a product page, then came to the cart, then to the checkout.

    A visit's requests follow each other by at most ``pause``. Requests are first put together by host and day, so a crawler's
    are spread over tasks. Each part of a visit keeps its first product page, its first cart, its first cart after a
    product page and its last checkout, which is all that is needed to follow the visit across midnight."""
    page = prefix_before("url", "?")
    requests = timed_requests(lines).select("host", F.to_date("at").alias("day"), "at", F.when(page.startswith("/products/"), F.col("at")).alias("product"),
                                            F.when(page == "/cart", F.col("at")).alias("cart"), F.when(page == "/checkout", F.col("at")).alias("checkout"))
    starts = lambda begin, end, order: F.when(F.col(begin) > F.lag(end).over(order) + F.expr(f"INTERVAL {pause}"), 1).otherwise(0)
    by_day, by_host = Window.partitionBy("host", "day").orderBy("at"), Window.partitionBy("host").orderBy("begin")
    numbered = requests.withColumn("new", starts("at", "at", by_day)).withColumn("part", F.sum("new").over(by_day))
    # equal times are one step of this window, so a cart at the moment of the product page counts
    seen = F.min("product").over(Window.partitionBy("host", "day", "part").orderBy("at"))
    parts = numbered.withColumn("cart_after", F.when(seen.isNotNull(), F.col("cart"))).groupBy("host", "day", "part").agg(
        F.min("at").alias("begin"), F.max("at").alias("end"), *(F.min(c).alias(c) for c in ("product", "cart", "cart_after")),
        F.max("checkout").alias("checkout"))
    joined = parts.withColumn("new", starts("begin", "end", by_host)).withColumn("visit", F.sum("new").over(by_host))
    first_product = F.min("product").over(Window.partitionBy("host", "visit"))
    reached = F.when(F.col("product") == F.col("first_product"), F.col("cart_after")).when(F.col("begin") > F.col("first_product"), F.col("cart"))
    visits = joined.withColumn("first_product", first_product).groupBy("host", "visit").agg(
        F.min("begin").alias("begin"), F.min("product").alias("product"), F.min(reached).alias("cart"), F.max("checkout").alias("checkout"))
    return visits.groupBy(F.trunc("begin", "month").alias("month")).agg(
        F.count("*").alias("n_visits"), F.count("product").alias("n_product"), F.count("cart").alias("n_cart"),
        F.count(F.when(F.col("checkout") >= F.col("cart"), 1)).alias("n_checkout"))


def clicks(lines: DataFrame, site: str = SITE) -> DataFrame:
    """``source``, ``target`` and ``n``: how often visitors followed a link from one page of the site to another."""
    answered = page_requests(lines, site).where("status in ('200', '304') and referrer like '/%' and page like '/%' and referrer != page")
    return answered.groupBy(F.col("referrer").alias("source"), F.col("page").alias("target")).agg(F.count("*").alias("n"))


def url_rank(links: DataFrame, out: str, follow: float = 0.85, precision: float = 1e-6) -> DataFrame:
    """Each page's share of an endless visitor's time, who follows a click with probability ``follow`` and else, or where no click
    leads on, jumps to any page.

    The shares are those of the sum 1 + f(1) + f(f(1)) + ..., where f passes what pages hold along their links, times ``follow``. Each
    round adds a term. If every page's new term lies between two multiples of the term before, all later terms do, which bounds
    the rest of the sum: rounds end once these bounds are within ``precision``, which takes far fewer than waiting for
    terms to vanish. Each round is written below ``out``, so a lost executor repeats one round at most."""
    links = write_table(links.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("source"))), f"{out}/links")
    pages = write_table(links.select(F.explode(F.array(F.struct(F.col("source").alias("page"), F.lit(0).cast("bigint").alias("n")),
                                                       F.struct(F.col("target").alias("page"), F.col("n")))).alias("end"))
                        .groupBy("end.page").agg(F.sum("end.n").alias("n_clicks")), f"{out}/pages")
    state = pages.select("page", F.lit(1.0).alias("total"), F.lit(1.0).alias("term"), F.lit(1.0).alias("before"))
    rounds, rest = 0, 0.0
    while True:
        rounds += 1
        passed = (links.join(state.select(F.col("page").alias("source"), "term"), "source").groupBy(F.col("target").alias("page"))
                  .agg((follow * F.sum(F.col("term") * F.col("share"))).alias("passed")))
        term = F.coalesce("passed", F.lit(0.0))
        state = write_table(state.join(passed, "page", "left").select("page", (F.col("total") + term).alias("total"), F.col("term").alias("before"),
                                                                      term.alias("term")), f"{out}/round={rounds}")
        ratio = F.col("term") / F.when(F.col("before") > 0, F.col("before"))
        low, high, left = state.agg(F.min(ratio), F.max(ratio), F.coalesce(F.sum("term"), F.lit(0.0))).first()
        if left * follow / (1 - follow) <= precision / 4:
            break
        if high is not None and high < 1 and high / (1 - high) - low / (1 - low) <= precision / 2:
            rest = (high / (1 - high) + low / (1 - low)) / 2
            break
    whole = state.select("page", (F.col("total") + rest * F.col("term")).alias("whole"))
    total = F.broadcast(whole.agg(F.sum("whole").alias("all")))
    return whole.crossJoin(total).join(pages, "page").select("page", (F.col("whole") / F.col("all")).alias("score"), "n_clicks")


# ---------------------------------------------------------------- jobs

def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weblog_lines")


def broken_link_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return broken_link_sources(_lines(spark, data_dir))


def checkout_funnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkout_funnel(_lines(spark, data_dir))


def url_rank_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return url_rank(clicks(_lines(spark, data_dir)), output_dir(spark, "url_rank", out_dir))


# ---------------------------------------------------------------- expected-result SQL (DuckDB)

_REQUESTS = f"""{LOG_FIELDS_SQL.strip()},
once AS (SELECT file_name, line_no, any_value(f) AS r FROM f WHERE n_tokens >= 10 GROUP BY 1, 2),
timed AS (
  SELECT r.host AS host, r.status AS status, r.path AS page, r.referrer_token AS ref,
         try_strptime(substr(r.ts_text, 1, 20) || ' ' || regexp_replace(regexp_extract_all(r.line, '[^ \\t\\n\\r\\x0B\\f]+')[5], '\\]$', ''), '%d/%b/%Y:%H:%M:%S %z') AS moment
  FROM once
),
addressed AS (
  SELECT host, status, page, moment, CASE WHEN regexp_matches(ref, '^"https?://.*"$') THEN split_part(trim(ref, '"'), '?', 1) END AS address
  FROM timed WHERE moment IS NOT NULL
),
requests AS (
  SELECT host, status, page, moment, CASE WHEN starts_with(address, '{SITE}/') THEN substr(address, {len(SITE) + 1}) ELSE address END AS referrer
  FROM addressed
)"""

BROKEN_LINK_SOURCES_SQL = f"""WITH {_REQUESTS},
views AS (SELECT host, moment, min(page) AS page FROM requests WHERE status IN ('200', '304') GROUP BY 1, 2),
missing AS (
  SELECT m.page, m.referrer, CASE WHEN m.moment - v.moment <= INTERVAL 30 MINUTE THEN v.page END AS before
  FROM (SELECT * FROM requests WHERE status = '404') m ASOF LEFT JOIN views v ON m.host = v.host AND m.moment > v.moment
)
SELECT page AS missing_page, coalesce(referrer, before) AS source_page, count(*) AS n_requests, count(referrer) AS n_referred
FROM missing GROUP BY 1, 2"""

CHECKOUT_FUNNEL_SQL = f"""WITH {_REQUESTS},
marked AS (
  SELECT host, moment, page, CASE WHEN moment - lag(moment) OVER (PARTITION BY host ORDER BY moment) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS new
  FROM requests
),
numbered AS (SELECT host, moment, page, sum(new) OVER (PARTITION BY host ORDER BY moment ROWS UNBOUNDED PRECEDING) AS visit FROM marked),
products AS (SELECT host, visit, min(moment) AS moment FROM numbered WHERE starts_with(page, '/products/') GROUP BY 1, 2),
carts AS (
  SELECT n.host, n.visit, min(n.moment) AS moment FROM numbered n JOIN products p ON n.host = p.host AND n.visit = p.visit
  WHERE n.page = '/cart' AND n.moment >= p.moment GROUP BY 1, 2
),
checkouts AS (
  SELECT n.host, n.visit, min(n.moment) AS moment FROM numbered n JOIN carts c ON n.host = c.host AND n.visit = c.visit
  WHERE n.page = '/checkout' AND n.moment >= c.moment GROUP BY 1, 2
),
visits AS (SELECT host, visit, min(moment) AS moment FROM numbered GROUP BY 1, 2)
SELECT CAST(date_trunc('month', make_timestamp(epoch_us(v.moment))) AS DATE) AS month, count(*) AS n_visits,
       count(p.moment) AS n_product, count(c.moment) AS n_cart, count(k.moment) AS n_checkout
FROM visits v LEFT JOIN products p ON v.host = p.host AND v.visit = p.visit LEFT JOIN carts c ON v.host = c.host AND v.visit = c.visit
LEFT JOIN checkouts k ON v.host = k.host AND v.visit = k.visit
GROUP BY 1"""
