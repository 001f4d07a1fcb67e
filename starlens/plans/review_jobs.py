"""Jobs over the review-site dump: reviews, businesses, users, check-ins and tips.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame.
"Clean reviews" are the kept, valid review versions of
:func:`starlens.operators.reviews.clean_reviews`: one row per review ID.
Aggregations over clean reviews are combined map-side, so the one business
that draws a large share of all reviews costs no more than its partial
sums; joins to the small dimension tables happen after that aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlens.functions.columns import pair_bucket, utc_month, utc_year
from starlens.operators import business as biz
from starlens.operators import graph
from starlens.operators import reviews as rv
from starlens.operators.core import dense_core
from starlens.plans import outputs
from starlens.session import checkpoint, run_dir
from starlens.sources.tables import read_table


def _reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "reviews")


def _clean(spark: SparkSession, tables_dir: str, with_text: bool = False) -> DataFrame:
    return rv.clean_reviews(_reviews(spark, tables_dir), with_text=with_text)


def _per_business(clean: DataFrame) -> DataFrame:
    """``business_id, n_reviews, sum_stars`` of clean reviews."""
    return clean.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.sum("stars").alias("sum_stars")
    )


# ---------------------------------------------------------------- cleaning

def clean_reviews_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the review dump: write the clean table and the quarantine.

    Both are written as new committed versions under ``out_dir`` (a fresh
    folder in the checkpoint area when not given), so a rerun replaces what
    readers see. Returns the clean table read back from its written copy.
    """
    base = (out_dir or run_dir(spark, "clean_reviews")).rstrip("/")
    return write_clean_reviews(_reviews(spark, tables_dir), base)


def write_clean_reviews(reviews: DataFrame, base: str) -> DataFrame:
    """Write the ``clean`` and ``quarantine`` tables of delivered reviews under ``base``; return the clean one."""
    spark = reviews.sparkSession
    folder = outputs.write_table(rv.classify_versions(reviews), f"{base}/classified")
    written = spark.read.parquet(folder)
    bad = written.where(F.col("reason").isNotNull()).select(
        "review_id", "reason", "user_id", "business_id", "stars", "date"
    )
    outputs.write_table(bad, f"{base}/quarantine")
    clean = written.where(F.col("reason").isNull()).select(
        "review_id",
        rv.strip_ws(F.col("user_id")).alias("user_id"),
        rv.strip_ws(F.col("business_id")).alias("business_id"),
        "stars",
        "date",
    )
    return spark.read.parquet(outputs.write_table(clean, f"{base}/clean"))


def review_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reviews whose kept version is invalid, with the first failing reason, written to a quarantine table."""
    bad = rv.review_quarantine(_reviews(spark, tables_dir))
    return spark.read.parquet(outputs.write_table(bad, out_dir or run_dir(spark, "review_quarantine")))


def review_edit_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews delivered in several versions: count, span, first and last stars."""
    return rv.review_edit_history(_reviews(spark, tables_dir))


def latest_rating_per_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current rating of every user-business pair."""
    return rv.latest_rating_per_pair(_clean(spark, tables_dir))


# ---------------------------------------------------------------- summaries

def business_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample deviation, extremes and date span per business."""
    return _clean(spark, tables_dir).groupBy("business_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_reviews"),
        F.avg("stars").alias("mean_stars"),
        F.stddev_samp("stars").alias("stddev_stars"),
        F.min("stars").alias("min_stars"),
        F.max("stars").alias("max_stars"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def user_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity, distinct businesses, leniency and spread per user."""
    return _clean(spark, tables_dir).groupBy("user_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_reviews"),
        F.countDistinct("business_id").cast("bigint").alias("n_businesses"),
        F.avg("stars").alias("mean_stars"),
        F.stddev_samp("stars").alias("stddev_stars"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def _monthly(clean: DataFrame) -> DataFrame:
    return clean.groupBy("business_id", utc_month(F.col("date")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_reviews"), F.sum("stars").alias("sum_stars")
    )


def monthly_business_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review count and mean stars per business and UTC month."""
    m = _monthly(_clean(spark, tables_dir))
    return m.select(
        "business_id",
        "month",
        F.col("n_reviews").cast("bigint"),
        (F.col("sum_stars") / F.col("n_reviews")).alias("mean_stars"),
    )


def business_trailing_year_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twelve-month trailing count and mean per business and active month.

    The window runs over the monthly totals (at most one row per month per
    business), so even the busiest business is a short partition.
    """
    m = _monthly(_clean(spark, tables_dir)).withColumn(
        "_mi", F.year("month") * 12 + F.month("month")
    )
    w = Window.partitionBy("business_id").orderBy("_mi").rangeBetween(-11, 0)
    n = F.sum("n_reviews").over(w)
    s = F.sum("sum_stars").over(w)
    return m.select(
        "business_id", "month", n.cast("bigint").alias("n_12m"), (s / n).alias("mean_12m")
    )


def review_rollup_city_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews by city key and UTC year, with city subtotals and a grand total."""
    clean = _clean(spark, tables_dir)
    per = clean.groupBy("business_id", utc_year(F.col("date")).alias("year")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("stars").alias("_s")
    )
    loc = biz.normalize_locations(read_table(spark, tables_dir, "businesses")).select(
        "business_id", "city_key"
    )
    rolled = per.join(loc, "business_id").rollup("city_key", "year").agg(
        F.sum("_n").alias("n"), F.sum("_s").alias("s"), F.grouping_id().alias("_g")
    )
    level = F.when(F.col("_g") == 0, "city_year").when(F.col("_g") == 1, "city").otherwise("all")
    return rolled.select(
        level.alias("level"),
        "city_key",
        F.col("year").cast("int"),
        F.col("n").cast("bigint").alias("n_reviews"),
        (F.col("s") / F.col("n")).alias("mean_stars"),
    )


def business_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per business and trimmed category token."""
    return biz.business_categories(read_table(spark, tables_dir, "businesses"))


def normalize_business_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical city key, state, postal code and coordinates per business."""
    return biz.normalize_locations(read_table(spark, tables_dir, "businesses"))


def category_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Businesses, clean reviews and mean stars per category."""
    cats = biz.business_categories(read_table(spark, tables_dir, "businesses"))
    per = _per_business(_clean(spark, tables_dir))
    agg = cats.join(per, "business_id", "left").groupBy("category").agg(
        F.count(F.lit(1)).alias("n_businesses"),
        F.coalesce(F.sum("n_reviews"), F.lit(0)).alias("n"),
        F.sum("sum_stars").alias("s"),
    )
    return agg.select(
        "category",
        F.col("n_businesses").cast("bigint"),
        F.col("n").cast("bigint").alias("n_reviews"),
        F.when(F.col("n") > 0, F.col("s") / F.col("n")).alias("mean_stars"),
    )


def explode_checkins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per check-in time token."""
    return biz.explode_checkins(read_table(spark, tables_dir, "checkins"))


def checkin_hour_of_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check-ins per UTC weekday (Monday 1) and hour: all 168 cells."""
    t = biz.explode_checkins(read_table(spark, tables_dir, "checkins"))
    micros = F.unix_micros("checkin_time")
    day = F.floor(micros / F.lit(86_400_000_000))
    # 1970-01-01 was a Thursday (4 with Monday as 1).
    dow = (F.pmod(day + F.lit(3), F.lit(7)) + 1).cast("int")
    hour = F.floor(F.pmod(micros, F.lit(86_400_000_000)) / F.lit(3_600_000_000)).cast("int")
    counts = t.groupBy(dow.alias("day_of_week"), hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("n")
    )
    grid = spark.range(168).select(
        (F.floor(F.col("id") / 24) + 1).cast("int").alias("day_of_week"),
        F.pmod(F.col("id"), F.lit(24)).cast("int").alias("hour"),
    )
    return grid.join(counts, ["day_of_week", "hour"], "left").select(
        "day_of_week", "hour", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_checkins")
    )


def elite_vs_regular_stars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean reviews written in the author's elite years versus the rest."""
    clean = _clean(spark, tables_dir)
    users = read_table(spark, tables_dir, "users").select(
        "user_id", F.coalesce("elite", F.array().cast("array<int>")).alias("elite"),
        F.lit(True).alias("_known"),
    )
    j = clean.join(users, "user_id", "left")
    group = (
        F.when(F.col("_known").isNull(), "unknown")
        .when(F.array_contains("elite", utc_year(F.col("date"))), "elite")
        .otherwise("regular")
    )
    names = ("elite", "regular", "unknown")
    agg = j.withColumn("_grp", group).agg(
        *[F.count_if(F.col("_grp") == g).alias(f"n{i}") for i, g in enumerate(names)],
        *[F.avg(F.when(F.col("_grp") == g, F.col("stars"))).alias(f"m{i}") for i, g in enumerate(names)],
    )
    args = ", ".join(f"'{g}', n{i}, m{i}" for i, g in enumerate(names))
    return agg.selectExpr(f"stack(3, {args}) as (group, n_reviews, mean_stars)").select(
        "group", F.col("n_reviews").cast("bigint"), "mean_stars"
    )


def review_length_by_stars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stars value: reviews, reviews with text and mean trimmed text length."""
    clean = _clean(spark, tables_dir, with_text=True)
    t = rv.strip_ws(F.col("text"))
    has = t.isNotNull() & (t != "")
    return clean.groupBy("stars").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_reviews"),
        F.count_if(has).cast("bigint").alias("n_with_text"),
        F.avg(F.when(has, F.length(t))).alias("mean_chars"),
    )


def dedupe_tips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct tip rows with the number of delivered copies."""
    return biz.dedupe_tips(read_table(spark, tables_dir, "tips"))


def tips_and_reviews_per_business(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean reviews, distinct tips and check-ins of every listed business."""
    b = read_table(spark, tables_dir, "businesses").select("business_id")
    r = _clean(spark, tables_dir).groupBy("business_id").agg(F.count(F.lit(1)).alias("r"))
    t = (
        biz.dedupe_tips(read_table(spark, tables_dir, "tips"))
        .groupBy("business_id")
        .agg(F.count(F.lit(1)).alias("t"))
    )
    c = (
        biz.explode_checkins(read_table(spark, tables_dir, "checkins"))
        .groupBy("business_id")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    j = b.join(r, "business_id", "left").join(t, "business_id", "left").join(c, "business_id", "left")
    return j.select(
        "business_id",
        *[F.coalesce(F.col(x), F.lit(0)).cast("bigint").alias(n)
          for x, n in (("r", "n_reviews"), ("t", "n_tips"), ("c", "n_checkins"))],
    )


def orphan_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review and tip rows whose user or business is missing from its table.

    Rows are first counted per ID, so the anti-join sees each ID once, however
    many rows it has.
    """
    dims = {
        "user": read_table(spark, tables_dir, "users").select(F.col("user_id").alias("_id")),
        "business": read_table(spark, tables_dir, "businesses").select(F.col("business_id").alias("_id")),
    }
    srcs = {"reviews": read_table(spark, tables_dir, "reviews"), "tips": read_table(spark, tables_dir, "tips")}
    parts = []
    for src, df in srcs.items():
        for side, dim in dims.items():
            per_id = df.groupBy(F.col(f"{side}_id").alias("_id")).agg(F.count(F.lit(1)).alias("_n"))
            missing = per_id.join(dim, "_id", "left_anti")
            parts.append(
                missing.agg(
                    F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"),
                    F.count("_id").cast("bigint").alias("n_ids"),
                ).select(F.lit(src).alias("source"), F.lit(side).alias("side"), "n_rows", "n_ids")
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- graph

def friend_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undirected friendship edges between known users."""
    return graph.friend_edges(read_table(spark, tables_dir, "users"))


def friend_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected component (smallest member) and its size for every user."""
    users = read_table(spark, tables_dir, "users")
    edges = graph.friend_edges(users).select(F.col("user_a").alias("u"), F.col("user_b").alias("v"))
    comp = graph.connected_components(users.select(F.col("user_id").alias("node")), edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("user_id"),
        F.col("component").alias("component_id"),
        F.col("component_size").cast("bigint"),
    )


def friend_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of every user over the directed friend links (damping 0.85)."""
    users = read_table(spark, tables_dir, "users")
    links = graph.directed_friend_links(users)
    ranks = graph.pagerank(users.select(F.col("user_id").alias("node")), links)
    return ranks.select(F.col("node").alias("user_id"), "rank")


# ---------------------------------------------------------------- sketches

def distinct_reviewers_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct reviewers per business, from sketches that are exact for small numbers."""
    return _clean(spark, tables_dir).groupBy("business_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", 12)).cast("double").alias("n_users_est")
    )


def star_quantiles_approx_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of clean review stars per city key (rank error 1e-4)."""
    clean = _clean(spark, tables_dir)
    loc = biz.normalize_locations(read_table(spark, tables_dir, "businesses")).select(
        "business_id", "city_key"
    )
    q = F.percentile_approx("stars", [0.25, 0.5, 0.75], 10_000)
    agg = clean.join(loc, "business_id").groupBy("city_key").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_reviews"), q.alias("_q")
    )
    return agg.select(
        "city_key", "n_reviews", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p25", "p50", "p75"))]
    )


def top_reviewers_approx(spark: SparkSession, tables_dir: str, share: float = 0.001) -> DataFrame:
    """Users writing at least ``share`` of all clean reviews, with their estimated counts.

    One aggregation keeps a frequent-items sketch of at most 100,000 counters.
    At most ``1 / share`` users can reach the share, so asking for twice as
    many leaves room for users near it.
    """
    top = _clean(spark, tables_dir).agg(
        F.expr(f"approx_top_k(user_id, {int(2 / share)}, 100000)").alias("top"), F.count(F.lit(1)).alias("total")
    )
    return top.select("total", F.inline("top")).where(F.col("count") >= F.lit(share) * F.col("total")).select(
        F.col("item").alias("user_id"), F.col("count").cast("bigint").alias("n_reviews_est")
    )


# ---------------------------------------------------------------- recommendation inputs

def top_businesses_per_city(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Each city's ``n`` most reviewed businesses (then higher mean, then ID)."""
    per = _per_business(_clean(spark, tables_dir))
    loc = biz.normalize_locations(read_table(spark, tables_dir, "businesses")).select(
        "business_id", "city_key"
    )
    mean = F.col("sum_stars") / F.col("n_reviews")
    w = Window.partitionBy("city_key").orderBy(
        F.desc("n_reviews"), F.desc("mean_stars"), F.asc("business_id")
    )
    return (
        per.join(loc, "business_id")
        .withColumn("mean_stars", mean)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select(
            "city_key", F.col("rank").cast("int"), "business_id",
            F.col("n_reviews").cast("bigint"), "mean_stars",
        )
    )


def _top_keys(clean: DataFrame, col: str, n: int) -> DataFrame:
    """The ``n`` keys of ``col`` with most clean reviews (ties by key), as one column.

    How many keys have each count tells the count at which the list ends.
    All keys above it are taken, and only the keys at it are put in order.
    """
    counts = checkpoint(clean.groupBy(col).agg(F.count(F.lit(1)).alias("_n")))
    # Few rows: N reviews allow fewer than sqrt(2 N) different counts.
    sizes = counts.groupBy("_n").agg(F.count(F.lit(1)).alias("_keys"))
    reached = sizes.withColumn("_upto", F.sum("_keys").over(Window.orderBy(F.desc("_n"))))
    edge = reached.where(F.col("_upto") >= n).orderBy(F.desc("_n")).first()
    if edge is None:
        return counts.select(col)
    tied = counts.where(F.col("_n") == edge["_n"]).orderBy(col).limit(n - edge["_upto"] + edge["_keys"])
    return counts.where(F.col("_n") > edge["_n"]).select(col).unionByName(tied.select(col))


def select_active_subset(
    spark: SparkSession, tables_dir: str, n_users: int = 30_000, n_items: int = 30_000
) -> DataFrame:
    """Clean reviews between the ``n_users`` most active users and ``n_items`` businesses."""
    return active_subset(_clean(spark, tables_dir), n_users, n_items)


def active_subset(clean: DataFrame, n_users: int = 30_000, n_items: int = 30_000) -> DataFrame:
    """The rows of ``clean`` between its most active users and most reviewed businesses."""
    users = _top_keys(clean, "user_id", n_users)
    items = _top_keys(clean, "business_id", n_items)
    return (
        clean.join(users, "user_id", "left_semi")
        .join(items, "business_id", "left_semi")
        .select("review_id", "user_id", "business_id", "stars")
    )


def _split_col():
    return F.when(pair_bucket("split", F.col("user_id"), F.col("business_id")) < 1000, "test").otherwise(
        "train"
    )


def split_train_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """90/10 split of clean reviews by a hash of the user-business pair."""
    return _clean(spark, tables_dir).select("review_id", _split_col().alias("split"))


def review_dump_to_rating_files_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Subset and split the clean reviews, then write train and test rating CSV folders.

    Each folder holds ``user_id,business_id,stars`` files with a header line,
    written as a new committed version. Returns the rows with their split.
    """
    base = (out_dir or run_dir(spark, "rating_files")).rstrip("/")
    return write_rating_files(select_active_subset(spark, tables_dir), base)


def write_rating_files(ratings: DataFrame, base: str) -> DataFrame:
    """Split ``ratings`` and write the ``train`` and ``test`` CSV folders under ``base``; return the split rows."""
    folder = outputs.write_table(ratings.withColumn("split", _split_col()), f"{base}/rows")
    written = ratings.sparkSession.read.parquet(folder)
    for side in ("train", "test"):
        outputs.write_csv(
            written.where(F.col("split") == side).select("user_id", "business_id", "stars"),
            f"{base}/{side}",
        )
    return written


def dense_core_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None, k: int = 5) -> DataFrame:
    """Clean reviews between users and businesses that each have at least ``k`` partners among the rest.

    Written as a ratings table to ``out_dir``, by default a new folder of the run; a rerun replaces it.
    """
    core = dense_core(_clean(spark, tables_dir), k)
    core = core.select("review_id", "user_id", "business_id", "stars", "user_degree", "business_degree")
    return spark.read.parquet(outputs.write_table(core, out_dir or run_dir(spark, "dense_core_job")))
