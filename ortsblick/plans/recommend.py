"""Household recommendation jobs: flat sizes, tiered top-k per request, rerank.

Requests are reduced to distinct *profiles* (priced size, threshold, cluster
choice, relax flag): the answer depends on nothing else, so the area pairing
grows with the number of distinct profiles (bounded by the form's options),
not with the number of households.  Each profile meets the areas through an
equi-join on the cluster id with the area table broadcast when its measured
size allows, otherwise through a salted shuffle join.  Per (profile, tier) a
top-k runs with a partial limit before the shuffle, and only the winning tier
of each profile survives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ortsblick.functions.keys import trim_lower
from ortsblick.functions.rent import interpolate_rent
from ortsblick.operators import affordability as R
from ortsblick.plans.areas import final_area_master
from ortsblick.plans import sqlparts as Q
from ortsblick.session import checkpoint_root, output_root
from ortsblick.sources.store import publish_and_read
from ortsblick.sources.tables import Inputs

KEYS = ["bezirk", "ortsteil"]
# Flat size in m² by household type; families add a room per child and shared
# flats (WG) price one room per person.
SIZE_SINGLE, SIZE_COUPLE, SIZE_FAMILY_BASE, SIZE_PER_CHILD = 35, 55, 55, 15
SIZE_WG_ROOM, SIZE_SENIOR, SIZE_OTHER, DEFAULT_WG_PEOPLE = 18, 40, 35, 3
# Largest area table (rows of about 150 bytes) broadcast to every task.
AREA_BROADCAST_LIMIT = 200_000
AREAS_PER_SALT = 50_000
# Pairs of a profile and an area that a task is meant to rank, about 100 MB of them.
PAIRS_PER_TASK = 500_000
PROFILE_COLS = ["priced_m2", "threshold", "pref_all", "pref_clusters", "relax"]

# Rerank weights: household-type defaults, amenity labels and the quiet penalty.
TYPE_WEIGHTS = {
    "family": {"schools": 0.8, "nightclub": -0.5},
    "wg": {"cafes": 0.7, "bar": 0.7, "restaurant": 0.4},
    "senior": {"nightclub": -0.4},
}
AMENITY_LABELS = {"Cafes": "cafes", "Restaurants": "restaurant", "Bars": "bar",
                  "Nightclubs": "nightclub", "Schools": "schools"}
QUIET_PENALTY = {"bar": -0.5, "nightclub": -0.5}
RERANK_COLUMNS = ["cafes", "restaurant", "bar", "nightclub", "schools"]


def stand_in_cluster(col: str = "ortsteil") -> Column:
    return (F.length(F.col(col)) % 4).cast("int")


def sizes_of(requests: DataFrame) -> DataFrame:
    """Add required_m2 and priced_m2 to request rows."""
    t = trim_lower("hh_type")
    kids = F.coalesce(F.col("children"), F.lit(0))
    people = F.coalesce(F.col("wg_people"), F.lit(DEFAULT_WG_PEOPLE))
    required = (F.when(t == "single", F.lit(SIZE_SINGLE))
                .when(t == "couple", F.lit(SIZE_COUPLE))
                .when(t == "family", F.lit(SIZE_FAMILY_BASE) + F.lit(SIZE_PER_CHILD) * kids)
                .when(t == "wg", F.lit(SIZE_WG_ROOM) * people)
                .when(t == "senior", F.lit(SIZE_SENIOR))
                .otherwise(F.lit(SIZE_OTHER))).cast("int")
    priced = (F.when(F.col("size_m2").isNotNull(), F.col("size_m2"))
              .when(t == "wg", F.lit(SIZE_WG_ROOM)).otherwise(required)).cast("int")
    return requests.withColumns({"required_m2": required, "priced_m2": priced})


def distinct_requests(spark: SparkSession, base: str) -> DataFrame:
    """One row per request id (repeated deliveries are identical copies)."""
    return Inputs(spark, base).households.dropDuplicates(["request_id"])


def household_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Required and priced flat size per request."""
    return sizes_of(distinct_requests(spark, base)).select("request_id", "required_m2", "priced_m2")


def with_profile(requests: DataFrame) -> DataFrame:
    """Add the profile columns that determine a request's answer."""
    cl = F.array_sort(F.array_distinct(F.col("clusters")))
    pref_all = F.col("clusters").isNull() | (F.size("clusters") == 0)
    return sizes_of(requests).withColumns({
        "pref_all": pref_all,
        "pref_clusters": F.when(pref_all, F.array().cast("array<int>")).otherwise(cl),
        "relax": F.coalesce(F.col("relax"), F.lit(False)),
    })


def area_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Areas with cluster, rent per m², income and the amenity sum; checkpointed."""
    checkpoint_root(spark)
    m = final_area_master(spark, base)
    return m.select(
        *KEYS, stand_in_cluster().alias("k4_cluster"),
        interpolate_rent(R.CLASS_COL).alias("rent_per_m2"),
        F.col(R.INCOME_COL).alias("_income"),
        R.amenity_sum(present=m.columns).alias("_amen"),
        *[F.col(c) for c in RERANK_COLUMNS if c in m.columns],
    ).checkpoint()


def pair_profiles_with_areas(profiles: DataFrame, areas: DataFrame, n_areas: int) -> DataFrame:
    """Every (profile, area) evaluation, joined on the cluster id.

    Each profile is expanded to the cluster ids present in the area table (a
    handful, fetched by one tiny distinct job), so the join is an equi-join.  A small area table is broadcast;
    above the limit, areas are salted into buckets and profiles replicated per
    bucket so that no cluster key lands in one task.  Profiles are few and short, so
    they are dealt out by the number of their pairs, not by their own size.  Each gets a
    number, ``profile``, that deals them out and stands for its columns in the ranking:
    pairs with a broadcast area table are then ranked where they are made.  ``profiles``
    must be stored, so that a repeated task gives the same numbers.
    """
    tasks = profiles.count() * n_areas // PAIRS_PER_TASK + 1
    profiles = profiles.withColumn("profile", F.monotonically_increasing_id()).repartition(tasks, "profile")
    ids = sorted(r[0] for r in areas.select("k4_cluster").distinct().collect())
    p = profiles.withColumn("k4_cluster", F.explode(F.array(*[F.lit(i) for i in ids]).cast("array<int>")))
    if n_areas <= AREA_BROADCAST_LIMIT:
        return p.join(F.broadcast(areas), "k4_cluster")
    salts = max(1, -(-n_areas // AREAS_PER_SALT))
    a = areas.withColumn("_salt", F.pmod(F.xxhash64(*KEYS), F.lit(salts)))
    p = p.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return p.join(a, ["k4_cluster", "_salt"]).drop("_salt")


# Relative margin that keeps a strict order of computed ratios under rounding.
DOMINANCE_MARGIN = 1e-9
PRUNE_DOMINATED = True


def prune_dominated(areas: DataFrame, k: int) -> DataFrame:
    """Drop areas that cannot reach the top k of any request with a size above 0 (exact).

    Within a cluster, an area x beats an area y for every flat size when its
    rent-to-income per m² is lower (by a margin above rounding error) and its
    amenity sum is at least as high: x then has a lower ratio and score in
    every tier y belongs to.  An area beaten by k areas of its cluster is
    never shown.  Two anchor sets certify this cheaply: the k areas with the
    lowest ratio, and the k lowest among the amenity-richest quarter.  An area
    without a ratio is beaten by any k areas with one.  All steps are
    windows or aggregates partitioned by cluster plus one small table per
    cluster, so no pair of areas is ever formed.
    """
    a = F.try_divide(F.col("rent_per_m2"), F.col("_income"))
    base = areas.withColumn("_a", F.when(F.col("_income") != 0, a))
    valid = base.where(F.col("_a").isNotNull())
    q = valid.groupBy("k4_cluster").agg(F.percentile_approx("_amen", 0.75, 1000).alias("_q"))
    order = [F.col("_a"), F.col("bezirk"), F.col("ortsteil")]

    def anchors(df: DataFrame, tag: str) -> DataFrame:
        w = Window.partitionBy("k4_cluster").orderBy(*order)
        top = df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
        return top.groupBy("k4_cluster").agg(
            F.max("_a").alias(f"_a{tag}"), F.min("_amen").alias(f"_m{tag}"),
            F.count(F.lit(1)).alias(f"_n{tag}"))

    rich = valid.join(F.broadcast(q), "k4_cluster").where(F.col("_amen") >= F.col("_q")).drop("_q")
    bounds = anchors(valid, "1").join(anchors(rich, "2"), "k4_cluster", "left")
    margin = F.lit(1.0 - DOMINANCE_MARGIN)

    def beaten(tag: str) -> Column:
        return (F.coalesce(F.col(f"_n{tag}"), F.lit(0)) >= k) & (F.col("_a") * margin >= F.col(f"_a{tag}")) \
            & (F.col("_amen") <= F.col(f"_m{tag}"))

    kept_valid = valid.join(F.broadcast(bounds), "k4_cluster", "left").where(
        ~F.coalesce(beaten("1") | beaten("2"), F.lit(False))).select(*areas.columns)
    counts = valid.groupBy("k4_cluster").agg(F.count(F.lit(1)).alias("_nv"))
    nulls = base.where(F.col("_a").isNull()).join(F.broadcast(counts), "k4_cluster", "left") \
        .where(F.coalesce(F.col("_nv"), F.lit(0)) < k)
    wn = Window.partitionBy("k4_cluster").orderBy("bezirk", "ortsteil")
    kept_nulls = nulls.withColumn("_r", F.row_number().over(wn)).where(F.col("_r") <= k) \
        .select(*areas.columns)
    return kept_valid.unionByName(kept_nulls)


def recommend_profiles(profiles: DataFrame, areas: DataFrame, n_areas: int, k_max: int,
                       extra: list[str] | None = None) -> DataFrame:
    """Top ``k_max`` areas of the first non-empty tier for every profile.

    ``extra`` area columns are carried to the result, as is ``profile``, the number of the profile in this call.
    """
    pairs = pair_profiles_with_areas(profiles, areas, n_areas)
    est = F.col("rent_per_m2") * F.col("priced_m2").cast("double")
    pairs = pairs.withColumn("rent_to_income", F.try_divide(est, F.col("_income")))
    aff = F.coalesce(F.col("rent_to_income") <= F.col("threshold"), F.lit(False))
    pref = F.col("pref_all") | F.array_contains(F.col("pref_clusters"), F.col("k4_cluster"))
    pairs = pairs.withColumns({
        "score": R.score_expr(F.col("rent_to_income"), F.col("_amen")),
        "level": R.tier_level(pref, aff, F.col("rent_to_income"), F.col("relax")),
    })
    order = R.rank_order()
    w_tier = Window.partitionBy("profile", "level").orderBy(*order)
    top = pairs.withColumn("_r", F.row_number().over(w_tier)).where(F.col("_r") <= k_max)
    best = F.min("level").over(Window.partitionBy("profile"))
    top = top.withColumn("_best", best).where(F.col("level") == F.col("_best"))
    return top.select("profile", *PROFILE_COLS, F.col("_r").cast("int").alias("rank"), *KEYS, "k4_cluster",
                      "rent_per_m2", est.alias("est_monthly_rent"), "rent_to_income", "score",
                      R.tier_note(F.col("level")).alias("note"), *(extra or []))


def answers_for(requests: DataFrame, areas: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """(request_id, answer): the recommended areas of each distinct request as one array, best first.

    Requests of the same profile share its array, so their areas aren't shuffled one by one.
    """
    req = with_profile(requests)
    k_max = req.agg(F.max("k")).first()[0] or 0
    n_areas = areas.count()
    profiles = req.select(*PROFILE_COLS).distinct().checkpoint()
    k = max(k_max, 1)
    if PRUNE_DOMINATED:
        # The order by ratio only holds for sizes above 0; other profiles meet every area.
        sized = F.coalesce(F.col("priced_m2") > 0, F.lit(False))
        kept = prune_dominated(areas, k).checkpoint()
        ranked = recommend_profiles(profiles.where(sized), kept, kept.count(), k, extra)
        unsized = profiles.where(~sized)
        if not unsized.isEmpty():
            ranked = ranked.unionByName(recommend_profiles(unsized, areas, n_areas, k, extra))
    else:
        ranked = recommend_profiles(profiles, areas, n_areas, k, extra)
    row = F.struct("rank", *KEYS, "k4_cluster", "rent_per_m2", "est_monthly_rent", "rent_to_income", "score", "note", *(extra or []))
    whole = ranked.groupBy("profile", *PROFILE_COLS).agg(F.sort_array(F.collect_list(row)).alias("answer"))
    return req.select("request_id", "k", *PROFILE_COLS).join(whole, PROFILE_COLS).select(
        "request_id", F.filter("answer", lambda area: area["rank"] <= F.col("k")).alias("answer"))


def recommendations_for(requests: DataFrame, areas: DataFrame,
                        extra: list[str] | None = None) -> DataFrame:
    """Recommendations for a batch of distinct requests against an area table, one row per request and rank."""
    return answers_for(requests, areas, extra).select("request_id", F.inline("answer"))


def household_recommendations_df(spark: SparkSession, base: str) -> DataFrame:
    return recommendations_for(distinct_requests(spark, base), area_candidates(spark, base))


def household_recommendations(spark: SparkSession, base: str) -> DataFrame:
    """Top-k areas for every household request; published keyed by request id."""
    return publish_and_read(household_recommendations_df(spark, base), output_root(spark),
                            "household_recommendations", cluster_by=["request_id"])


def weight_map(requests: DataFrame) -> DataFrame:
    """Per request: weight of each rerank column (type default + amenities + quiet)."""
    t = trim_lower("hh_type")
    strength = F.coalesce(F.col("strength"), F.lit(0.0))
    amen = F.coalesce(F.col("amenities"), F.array().cast("array<string>"))
    cols = {}
    for c in RERANK_COLUMNS:
        w = F.lit(0.0)
        for typ, ws in TYPE_WEIGHTS.items():
            if c in ws:
                w = w + F.when(t == typ, F.lit(ws[c])).otherwise(F.lit(0.0))
        for label, col in AMENITY_LABELS.items():
            if col == c:
                w = w + F.when(F.array_contains(amen, label), strength).otherwise(F.lit(0.0))
        if c in QUIET_PENALTY:
            w = w + F.when(F.coalesce(F.col("quiet"), F.lit(False)), F.lit(QUIET_PENALTY[c])) \
                .otherwise(F.lit(0.0))
        cols[f"w_{c}"] = w
    return requests.select("request_id", *[v.alias(k) for k, v in cols.items()])


def rerank(rows: DataFrame) -> DataFrame:
    """New order of each request's rows from its weights (``w_<column>``).

    z-scores use the mean and population deviation over the request's own
    rows (windows partitioned by request id, at most k rows each).  Without
    any weight the old order stays.
    """
    w = Window.partitionBy("request_id")
    score = F.lit(0.0)
    any_weight = F.lit(False)
    for c in RERANK_COLUMNS:
        x = F.col(c).cast("double")
        mu, sd = F.avg(x).over(w), F.stddev_pop(x).over(w)
        z = F.when(sd > 0, (x - mu) / sd)
        wc = F.col(f"w_{c}")
        score = score + F.when(z.isNotNull() & (wc != 0), wc * z).otherwise(F.lit(0.0))
        any_weight = any_weight | (wc != 0)
    rows = rows.withColumns({"hh_match_score": score, "_any": any_weight})
    order_w = Window.partitionBy("request_id").orderBy(
        F.when(F.col("_any"), -F.col("hh_match_score")).otherwise(F.lit(0.0)),
        F.when(F.col("_any"), F.col("est_monthly_rent")).otherwise(F.lit(0.0)).asc_nulls_last(),
        F.col("rank"))
    return rows.select("request_id", F.row_number().over(order_w).cast("int").alias("new_rank"),
                       "rank", *KEYS, "hh_match_score")


def household_rerank(spark: SparkSession, base: str) -> DataFrame:
    """Reorder each request's chosen areas by household-type and amenity preferences."""
    requests = distinct_requests(spark, base)
    recs = recommendations_for(requests, area_candidates(spark, base), RERANK_COLUMNS)
    return rerank(recs.join(weight_map(requests), "request_id"))


# Reference SQL (DuckDB) of the jobs above, used by the test suite.
HOUSEHOLD_SIZES_SQL = f"""
SELECT request_id, required_m2,
       CAST(CASE WHEN size_m2 IS NOT NULL THEN size_m2 WHEN t = 'wg' THEN 18 ELSE required_m2 END
            AS INTEGER) AS priced_m2
FROM (SELECT request_id, size_m2, t,
             CAST(CASE t WHEN 'single' THEN 35 WHEN 'couple' THEN 55
                         WHEN 'family' THEN 55 + 15 * coalesce(children, 0)
                         WHEN 'wg' THEN 18 * coalesce(wg_people, 3) WHEN 'senior' THEN 40
                         ELSE 35 END AS INTEGER) AS required_m2
      FROM (SELECT DISTINCT ON (request_id) *, {Q.trim_lower('hh_type')} AS t FROM households))"""
