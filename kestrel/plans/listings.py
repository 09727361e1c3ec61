"""House-listing jobs: load checks, profiling, cleaning, features, time splits and price models.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds ``listings.parquet``.
Column statistics are computed in a single aggregate per job and joined back as one
broadcast row (a proven size of one), so no job scans the table once per column.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.operators import ml, quality, relational
from kestrel.operators.metrics import regression_metrics
from kestrel.report import report
from kestrel.session import scratch_path
from kestrel.sources import read_table

# Expected listing columns and their Spark type names, in table order.
EXPECTED_SCHEMA = [
    ("no", "bigint"), ("mlsid", "string"), ("streetaddress", "string"), ("city", "string"),
    ("postalcode", "string"), ("listdate", "date"), ("offmktdate", "date"), ("daysonmarket", "int"),
    ("listprice", "double"), ("salescloseprice", "double"), ("bedrooms", "int"), ("bathstotal", "int"),
    ("livingarea", "double"), ("sqftaboveground", "double"), ("sqftbelowground", "double"),
    ("acres", "double"), ("taxes", "double"), ("yearbuilt", "int"), ("fireplaces", "int"),
    ("latitude", "double"), ("longitude", "double"), ("roof", "string"), ("garagedescription", "string"),
    ("assumablemortgage", "string"), ("schooldistrictnumber", "string"), ("unitnumber", "string"),
]

# Mortgage values meaning the loan can be taken over by the buyer.
ASSUMABLE_VALUES = ["Assumable Subject to Qualifying", "Information Coming"]

# Often-missing columns; a usable listing fills at least MIN_FILLED of them.
OFTEN_MISSING = ["acres", "taxes", "fireplaces", "roof", "garagedescription", "assumablemortgage", "unitnumber"]
MIN_FILLED = 4

# Roof materials that get a 0/1 column, in output order.
ROOF_TOKENS = ["Asphalt Shingles", "Pitched", "Age 8 Years or Less", "Age Over 8 Years", "Flat",
               "Metal", "Wood Shingles", "Tile", "Rubber", "Other"]

DESCRIBE_COLUMNS = ["listprice", "salescloseprice", "livingarea", "acres", "taxes", "daysonmarket",
                    "bedrooms", "bathstotal", "yearbuilt"]

CORRELATION_COLUMNS = ["salescloseprice", "listprice", "livingarea", "bedrooms", "bathstotal", "taxes",
                       "acres", "daysonmarket", "yearbuilt"]

# Candidate features for pruning, in decision order (roof flags follow).
PRUNING_CANDIDATES = ["acres", "taxes", "fireplaces", "unitnumber", "assumablemortgage", "livingarea",
                      "sqftaboveground", "sqftbelowground", "bedrooms", "bathstotal", "listprice"]

PCA_COLUMNS = ["livingarea", "bedrooms", "bathstotal", "listprice", "taxes"]

# What-if grid: relative price changes and commission rates.
PRICE_CHANGES = [-0.10, -0.05, 0.0, 0.05, 0.10]
COMMISSION_RATES = [0.05, 0.06]


def load(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings")


def roof_flag_name(token: str) -> str:
    return "roof_" + token.lower().replace(" ", "_")


# --------------------------------------------------------------------------- checks and cleaning

def load_check(spark: SparkSession, data_dir: str) -> DataFrame:
    df = load(spark, data_dir)
    distinct_ids = df.agg(F.count_distinct("no").cast("string").alias("e")).first()["e"]
    return quality.validate_schema(df, EXPECTED_SCHEMA, F.lit(distinct_ids))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_profile(load(spark, data_dir))


def not_assumable(spark: SparkSession, data_dir: str) -> DataFrame:
    df = load(spark, data_dir)
    return relational.filter_not_in(df, "assumablemortgage", ASSUMABLE_VALUES).select("no", "assumablemortgage")


def complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    df = load(spark, data_dir).select("no", quality.count_filled(OFTEN_MISSING).alias("filled"))
    return df.where(F.col("filled") >= MIN_FILLED)


def relisted(spark: SparkSession, data_dir: str) -> DataFrame:
    """One listing per MLS id: latest list date, then greatest listing number."""
    df = load(spark, data_dir)
    g = df.groupBy("mlsid").agg(F.max(F.struct("listdate", "no")).alias("_b"), F.count(F.lit(1)).alias("n_listings"))
    return g.select("mlsid", F.col("_b.no").alias("no"), F.col("_b.listdate").alias("listdate"), "n_listings")


def impute(spark: SparkSession, data_dir: str) -> DataFrame:
    df = load(spark, data_dir).select("no", "acres", "taxes", "fireplaces")
    return quality.impute(df, means=["acres", "taxes"], constants={"fireplaces": 0})


def outlier_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    df = load(spark, data_dir).select("no", "salescloseprice")
    return quality.within_sigma(df, "salescloseprice", 3.0)


# --------------------------------------------------------------------------- profiling

def describe(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.describe(load(spark, data_dir), DESCRIBE_COLUMNS)


def correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = quality.correlation_pairs(load(spark, data_dir), CORRELATION_COLUMNS)
    target = CORRELATION_COLUMNS[0]
    # Eight target pairs: ranking them in one window partition is bounded.
    w = Window.partitionBy("col_a").orderBy(F.abs("correlation").desc_nulls_last(), "col_b")
    return pairs.withColumn(
        "target_rank", F.when(F.col("col_a") == target, F.row_number().over(w)).cast("int")
    )


def trend_line(spark: SparkSession, data_dir: str) -> DataFrame:
    df = load(spark, data_dir).where(F.col("salescloseprice").isNotNull())
    x, y = F.col("livingarea").cast("double"), F.col("salescloseprice")
    g = df.groupBy("city").agg(
        F.count(F.lit(1)).alias("n"), F.var_pop(x).alias("_vx"), F.var_pop(y).alias("_vy"),
        F.regr_slope(y, x).alias("_slope"), F.regr_intercept(y, x).alias("_icpt"), F.corr(x, y).alias("_r"),
    )
    ok = (F.col("n") >= 2) & (F.col("_vx") > 0)
    return g.select(
        "city", "n",
        F.when(ok, F.col("_slope")).alias("slope"),
        F.when(ok, F.col("_icpt")).alias("intercept"),
        F.when(ok & (F.col("_vy") > 0), F.col("_r") * F.col("_r")).alias("r2"),
    )


def gaps_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day gaps between consecutive distinct list dates per city.

    Dates are made distinct first, so each city's window holds at most one row per calendar
    day however many listings the city has.
    """
    dates = load(spark, data_dir).select("city", "listdate").where(F.col("listdate").isNotNull()).distinct()
    w = Window.partitionBy("city").orderBy("listdate")
    gaps = dates.withColumn("gap_days", F.datediff("listdate", F.lag("listdate").over(w)))
    return gaps.where(F.col("gap_days").isNotNull()).groupBy("city", "gap_days").agg(
        F.count(F.lit(1)).alias("occurrences")
    )


def cohort_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    df = load(spark, data_dir).where(F.col("salescloseprice").isNotNull())
    q = df.agg(F.percentile(F.col("livingarea"), 0.1).alias("_q10"), F.percentile(F.col("livingarea"), 0.9).alias("_q90"))
    j = df.crossJoin(F.broadcast(q))
    hi, lo = F.col("livingarea") > F.col("_q90"), F.col("livingarea") < F.col("_q10")
    return j.agg(
        F.count_if(hi).alias("n_hi"), F.count_if(lo).alias("n_lo"),
        F.avg(F.when(hi, F.col("salescloseprice"))).alias("mean_hi"),
        F.avg(F.when(lo, F.col("salescloseprice"))).alias("mean_lo"),
    ).withColumn("gap", F.col("mean_hi") - F.col("mean_lo"))


def scenario_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean commission per sold home for each (price change, commission rate).

    The mean of price * (1 + change) * rate is (1 + change) * rate * mean(price), so the
    table is scanned once and the ten-row grid is applied to one statistics row.
    """
    mean = load(spark, data_dir).agg(F.avg("salescloseprice").alias("_m"))
    grid = spark.createDataFrame(
        [(pc, cr) for pc in PRICE_CHANGES for cr in COMMISSION_RATES], "price_change double, commission_rate double"
    )
    return F.broadcast(grid).crossJoin(mean).select(
        "price_change", "commission_rate",
        (F.col("_m") * (1 + F.col("price_change")) * F.col("commission_rate")).alias("mean_commission"),
    )


# --------------------------------------------------------------------------- features

def date_features(spark: SparkSession, data_dir: str) -> DataFrame:
    df = load(spark, data_dir)
    wd = F.dayofweek("listdate")
    return df.select(
        "no",
        F.year("listdate").alias("list_year"), F.month("listdate").alias("list_month"),
        F.dayofmonth("listdate").alias("list_day"), F.weekofyear("listdate").alias("list_week"),
        wd.alias("list_weekday"), wd.isin(1, 7).alias("listed_on_weekend"),
        F.datediff("offmktdate", "listdate").alias("days_listed"),
    )


def garage_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    g = F.col("garagedescription")
    flag = F.when(g.contains("Attached Garage"), 1).when(g.contains("Detached Garage"), 0)
    return load(spark, data_dir).select("no", flag.cast("int").alias("has_attached_garage"))


def roof_flags(df: DataFrame) -> DataFrame:
    return _with_roof_flags(df).select("no", *[roof_flag_name(t) for t in ROOF_TOKENS])


def roof_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return roof_flags(load(spark, data_dir))


def scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    df = load(spark, data_dir)
    d = F.col("daysonmarket").cast("double")
    s = df.agg(F.min(d).alias("_mn"), F.max(d).alias("_mx"), F.avg(d).alias("_mu"), F.stddev_samp(d).alias("_sd"),
               F.max("yearbuilt").alias("_ymax"))
    j = df.crossJoin(F.broadcast(s))
    mm = F.try_divide(d - F.col("_mn"), F.col("_mx") - F.col("_mn"))
    ln_reflect = F.log(F.col("_ymax") + 1 - F.col("yearbuilt"))
    return j.select(
        "no",
        mm.alias("scaled_daysonmarket"),
        F.round(mm * 100, 2).alias("pct_daysonmarket"),
        F.try_divide(d - F.col("_mu"), F.col("_sd")).alias("z_daysonmarket"),
        F.when(F.col("salescloseprice") > 0, F.log(F.col("salescloseprice"))).alias("log_price"),
        F.when(ln_reflect != 0, F.lit(1.0) / ln_reflect).alias("reflected_yearbuilt"),
    )


def prior_year_median(spark: SparkSession, data_dir: str) -> DataFrame:
    df = load(spark, data_dir).withColumn("list_year", F.year("listdate"))
    med = df.where(F.col("salescloseprice").isNotNull()).groupBy("city", "list_year").agg(
        F.percentile("salescloseprice", 0.5).alias("prior_year_median")
    ).withColumn("list_year", F.col("list_year") + 1)
    return df.select("no", "city", "list_year").join(med, on=["city", "list_year"], how="left").select(
        "no", "city", "list_year", "prior_year_median"
    )


def feature_pruning(spark: SparkSession, data_dir: str, sparse_share: float = 0.6, min_obs: int = 30,
                    max_abs_r: float = 0.8) -> DataFrame:
    """Keep or drop each candidate feature: sparse, then rare roof flag, then correlated.

    All statistics (NULL shares, flag sums, pairwise correlations) come from two aggregates;
    only the bounded candidate-by-candidate matrix reaches the driver for the ordered decision.
    """
    wide = _with_roof_flags(load(spark, data_dir))
    flag_names = [roof_flag_name(t) for t in ROOF_TOKENS]
    candidates = PRUNING_CANDIDATES + flag_names
    numeric = [c for c in candidates if dict(wide.dtypes)[c] not in ("string",)]
    first = wide.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in candidates],
        *[F.sum(F.col(c)).alias(f"sum_{c}") for c in flag_names],
    ).first()
    pairs = {(r["col_a"], r["col_b"]): r["correlation"] for r in quality.correlation_pairs(wide, numeric).collect()}
    n = first["_n"] or 0
    decisions, kept_numeric = [], []
    for c in candidates:
        reason = None
        share = (first[f"null_{c}"] / n) if n else None
        if share is not None and share > sparse_share:
            reason = "sparse"
        elif c in flag_names and (first[f"sum_{c}"] or 0) <= min_obs:
            reason = "rare"
        elif c in numeric:
            for k in kept_numeric:
                r = pairs.get((k, c), pairs.get((c, k)))
                if r is not None and abs(r) > max_abs_r:
                    reason = "correlated"
                    break
        if reason is None and c in numeric:
            kept_numeric.append(c)
        decisions.append((c, reason is None, reason))
    return spark.createDataFrame(decisions, "feature string, kept boolean, reason string")


def _with_roof_flags(df: DataFrame) -> DataFrame:
    tokens = F.split(F.col("roof"), ", ")
    return df.select("*", *[F.coalesce(F.array_contains(tokens, t), F.lit(False)).cast("int").alias(roof_flag_name(t))
                            for t in ROOF_TOKENS])


# --------------------------------------------------------------------------- time split and models

def time_split(spark: SparkSession, data_dir: str, test_days: int = 45) -> DataFrame:
    """Split assignment per kept listing: train before the cut, test when open at it."""
    return split_frame(spark, data_dir, test_days).select("no", "split", "known_days")


def split_frame(spark: SparkSession, data_dir: str, test_days: int = 45) -> DataFrame:
    """Train on homes sold before the cut, test on homes still open at it.

    ``known_days`` is the time on market as known at the cut, so test features carry no
    information from after it.
    """
    df = load(spark, data_dir)
    cut = df.agg(F.date_sub(F.max("offmktdate"), test_days).alias("_cut"))
    j = df.crossJoin(F.broadcast(cut))
    split = (F.when(F.col("offmktdate") < F.col("_cut"), F.lit("train"))
             .when((F.col("offmktdate") >= F.col("_cut")) & (F.col("listdate") <= F.col("_cut")), F.lit("test")))
    out = j.withColumn("split", split).where(F.col("split").isNotNull())
    known = F.when(F.col("split") == "test", F.datediff("_cut", "listdate")).otherwise(F.col("daysonmarket"))
    return out.withColumn("known_days", known.cast("int")).drop("_cut")


def _model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    s = split_frame(spark, data_dir)
    s = quality.impute(s, means=["acres", "taxes"])
    return s.withColumn("label", F.col("salescloseprice"))


PRICE_NUMERIC = ["livingarea", "bedrooms", "bathstotal", "yearbuilt", "acres", "taxes", "known_days"]


def _price_pipeline(estimator):
    return ml.feature_pipeline(categorical=["city"], numeric=PRICE_NUMERIC, estimator=estimator)


def price_forest(spark: SparkSession, data_dir: str, model_path: str | None = None, seed: int = 42) -> DataFrame:
    """Random-forest price model trained on past sales, saved, reloaded and applied to open homes.

    Reports how much each feature counts in the model.
    """
    from pyspark.ml import PipelineModel
    from pyspark.ml.regression import RandomForestRegressor

    data = _model_frame(spark, data_dir)
    train = data.where((F.col("split") == "train") & F.col("label").isNotNull())
    test = data.where((F.col("split") == "test") & F.col("label").isNotNull())
    rf = RandomForestRegressor(featuresCol="features", labelCol="label", numTrees=60, maxDepth=8, seed=seed)
    model = _price_pipeline(rf).fit(train)
    path = model_path or scratch_path(spark, "price_forest_model")
    model.write().overwrite().save(path)
    reloaded = PipelineModel.load(path)
    report("price model", _importances(spark, reloaded, train))
    return reloaded.transform(test).select("no", "salescloseprice", "prediction")


def price_importances(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Named feature importances of the sale-price forest trained on past sales, descending."""
    from pyspark.ml.regression import RandomForestRegressor

    data = _model_frame(spark, data_dir)
    train = data.where((F.col("split") == "train") & F.col("label").isNotNull())
    rf = RandomForestRegressor(featuresCol="features", labelCol="label", numTrees=60, maxDepth=8, seed=seed)
    model = _price_pipeline(rf).fit(train)
    return _importances(spark, model, train)


def _importances(spark: SparkSession, model, train: DataFrame) -> DataFrame:
    named = ml.named_importances(model, train.limit(1))
    rows = [(i + 1, name, float(v)) for i, (name, v) in enumerate(named)]
    return spark.createDataFrame(rows, "rank int, feature string, importance double")


def model_comparison(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    from pyspark.ml.regression import GBTRegressor, RandomForestRegressor

    data = _model_frame(spark, data_dir)
    train = data.where((F.col("split") == "train") & F.col("label").isNotNull()).cache()
    test = data.where((F.col("split") == "test") & F.col("label").isNotNull()).cache()
    models = {
        "forest": RandomForestRegressor(featuresCol="features", labelCol="label", numTrees=60, maxDepth=8, seed=seed),
        "gbt": GBTRegressor(featuresCol="features", labelCol="label", maxIter=60, maxDepth=5, stepSize=0.1, seed=seed),
    }
    out = None
    for name, est in models.items():
        pred = _price_pipeline(est).fit(train).transform(test)
        m = regression_metrics(pred, "label", "prediction").select(
            F.lit(name).alias("model"), F.col("n").alias("n_test"), "rmse", "mse", "r2", "mdape"
        )
        out = m if out is None else out.unionByName(m)
    return out


# --------------------------------------------------------------------------- unsupervised

def pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Principal components of five measures from their sample covariance matrix.

    The 5 x 5 covariance comes from one distributed aggregate; only that matrix reaches
    the driver for the eigen-decomposition.
    """
    df = load(spark, data_dir).dropna(subset=PCA_COLUMNS)
    k = len(PCA_COLUMNS)
    cols = [F.col(c).cast("double") for c in PCA_COLUMNS]
    row = df.agg(*[F.covar_samp(cols[i], cols[j]).alias(f"c{i}_{j}") for i in range(k) for j in range(i, k)]).first()
    cov = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            cov[i, j] = cov[j, i] = row[f"c{i}_{j}"] or 0.0
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    total = float(vals.sum())
    rows = []
    for comp, idx in enumerate(order, start=1):
        v = vecs[:, idx]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        rows.append((comp, float(vals[idx]), float(vals[idx] / total) if total else None, [float(x) for x in v]))
    return spark.createDataFrame(rows, "component int, variance double, share double, loadings array<double>")


def _size_price(spark: SparkSession, data_dir: str) -> DataFrame:
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    df = load(spark, data_dir).where(F.col("salescloseprice").isNotNull() & F.col("livingarea").isNotNull())
    v = VectorAssembler(inputCols=["livingarea", "salescloseprice"], outputCol="raw").transform(df)
    return StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(v).transform(v)


def gaussian_mixture(spark: SparkSession, data_dir: str, k: int = 4, seed: int = 42) -> DataFrame:
    """Soft clusters of sold listings by standardised living area and price."""
    from pyspark.ml.clustering import GaussianMixture
    from pyspark.ml.functions import vector_to_array

    data = _size_price(spark, data_dir)
    model = GaussianMixture(k=k, seed=seed, featuresCol="features").fit(data)
    out = model.transform(data)
    return out.select("no", "livingarea", "salescloseprice", F.col("prediction").alias("cluster"),
                      vector_to_array("probability").alias("probabilities"))


def bisecting_clusters(spark: SparkSession, data_dir: str, k: int = 4, seed: int = 42) -> DataFrame:
    """Divisive (bisecting k-means) clusters of sold listings by standardised size and price."""
    from pyspark.ml.clustering import BisectingKMeans

    data = _size_price(spark, data_dir)
    model = BisectingKMeans(k=k, seed=seed, featuresCol="features").fit(data)
    return model.transform(data).select("no", "livingarea", "salescloseprice", F.col("prediction").alias("cluster"))


def isotonic_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares non-decreasing fit of sale price on living area.

    Listings with equal area share one fitted value; Spark pools them (weighted by count)
    before pool-adjacent-violators, which gives the unique least-squares solution.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import IsotonicRegression

    df = load(spark, data_dir).where(F.col("salescloseprice").isNotNull() & F.col("livingarea").isNotNull())
    pts = df.groupBy("livingarea").agg(F.count(F.lit(1)).alias("n"), F.avg("salescloseprice").alias("label"))
    pts = VectorAssembler(inputCols=["livingarea"], outputCol="features").transform(pts)
    model = IsotonicRegression(featuresCol="features", labelCol="label", weightCol="n", isotonic=True).fit(pts)
    return model.transform(pts).select("livingarea", F.col("n").cast("long"), F.col("prediction").alias("fitted"))


def address_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """House number, street type and what stands before it, with the address reversed for search by ending."""
    words = F.filter(F.split("streetaddress", r"[\x20\x09-\x0D]+"), lambda w: w != "")
    parts = load(spark, data_dir).select("no", "streetaddress", words.alias("words"))
    before = F.array_join(F.slice("words", 1, F.greatest(F.size("words") - 1, F.lit(0))), " ")
    return parts.select("no", F.get("words", F.lit(0)).alias("first_word"), F.get("words", F.size("words") - 1).alias("last_word"),
                        F.when(F.size("words") > 0, before).alias("all_but_last"), F.reverse("streetaddress").alias("reversed"))


def with_walkscore(listings: DataFrame, scores: DataFrame, digits: int = 5) -> DataFrame:
    """Attach walkability scores by coordinates rounded to ``digits`` decimals on both sides.

    Rounded values are cast to one exact decimal type, so equal places match whatever decimals
    each source carries.  A place with several scores has the greatest, so no listing is doubled.
    """
    place = lambda c: F.round(F.col(c).cast("double"), digits).cast(f"decimal(12,{digits})")
    best = scores.groupBy(place("latitude").alias("_lat"), place("longitude").alias("_lon")).agg(F.max("walkscore").alias("walkscore"))
    left = listings.withColumn("_lat", place("latitude")).withColumn("_lon", place("longitude"))
    return left.join(best, on=["_lat", "_lon"], how="left").drop("_lat", "_lon")


def walkscore_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing with the walkability score of its place, NULL where none is known."""
    places = load(spark, data_dir).select("no", "latitude", "longitude")
    return with_walkscore(places, read_table(spark, data_dir, "walkscores"))


def feature_table(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """One row of features per listing for price models, next to the sale price.

    Ratios, roof age, garage, weekday, the city's median price of the year before and the place's
    walkability; -1 stands for anything unknown, so only the label can be NULL.  The table is
    written to ``out_path`` (by default a new folder in the session's shared one) and read back; its
    row count must equal that of the listings, and the number of known scores is reported.
    """
    rows = with_walkscore(load(spark, data_dir), read_table(spark, data_dir, "walkscores"))
    for more in (garage_flags, date_features, prior_year_median):
        extra = more(spark, data_dir)
        rows = rows.join(extra.select("no", *[c for c in ("has_attached_garage", "list_weekday", "prior_year_median") if c in extra.columns]), on="no", how="left")
    number = lambda c: F.col(c).cast("double")
    total = number("sqftbelowground") + number("sqftaboveground")
    features = {
        "total_sqft": total,
        "price_per_sqft": F.try_divide(number("listprice"), total),
        "baths_per_1000sqft": F.try_divide(1000 * number("bathstotal"), total),
        "lot_sqft": 43560 * number("acres"),
        "tax_to_list": F.try_divide(number("taxes"), number("listprice")),
        "bed_to_baths": F.try_divide(number("bedrooms"), number("bathstotal")),
        "old_roof": F.when(F.col("roof").contains("Age Over 8 Years"), 1).when(F.col("roof").contains("Age 8 Years or Less"), 0),
        "has_attached_garage": F.col("has_attached_garage"), "list_weekday": F.col("list_weekday"),
        "prior_year_median": F.col("prior_year_median"), "walkscore": F.col("walkscore"),
    }
    path = out_path or scratch_path(spark, "listing_features")
    rows.select("no", *[F.coalesce(c, F.lit(-1)).alias(name) for name, c in features.items()], "salescloseprice").write.mode("overwrite").parquet(path)
    table = spark.read.parquet(path)
    known = report("listing features", table.agg(F.count(F.lit(1)).alias("listings"), F.count_if(F.col("walkscore") >= 0).alias("with walkscore")))
    if known[0]["listings"] != load(spark, data_dir).count():
        raise ValueError("attaching other data changed the number of listings")
    return table


# --------------------------------------------------------------------------- the same results in SQL (DuckDB)

NOT_ASSUMABLE_SQL = """
SELECT no, assumablemortgage FROM listings
WHERE assumablemortgage IS NULL OR assumablemortgage NOT IN ('Assumable Subject to Qualifying', 'Information Coming')
"""

COMPLETE_ROWS_SQL = """
SELECT no, filled FROM (SELECT no, CAST((acres IS NOT NULL)::INT + (taxes IS NOT NULL)::INT + (fireplaces IS NOT NULL)::INT
  + (roof IS NOT NULL)::INT + (garagedescription IS NOT NULL)::INT + (assumablemortgage IS NOT NULL)::INT
  + (unitnumber IS NOT NULL)::INT AS INTEGER) AS filled FROM listings) WHERE filled >= 4
"""

RELISTED_SQL = """
SELECT mlsid, arg_max(no, (listdate, no)) AS no, max(listdate) AS listdate, count(*) AS n_listings
FROM listings GROUP BY mlsid
"""

IMPUTE_SQL = """
SELECT no, coalesce(acres, (SELECT avg(acres) FROM listings)) AS acres,
  coalesce(taxes, (SELECT avg(taxes) FROM listings)) AS taxes, coalesce(fireplaces, 0) AS fireplaces
FROM listings
"""

OUTLIER_FILTER_SQL = """
WITH s AS (SELECT avg(salescloseprice) AS mu, stddev_samp(salescloseprice) AS sd FROM listings)
SELECT no, salescloseprice FROM listings, s
WHERE salescloseprice > mu - 3 * sd AND salescloseprice < mu + 3 * sd
"""

DATE_FEATURES_SQL = """
SELECT no, CAST(year(listdate) AS INTEGER) AS list_year, CAST(month(listdate) AS INTEGER) AS list_month,
  CAST(day(listdate) AS INTEGER) AS list_day, CAST(weekofyear(listdate) AS INTEGER) AS list_week,
  CAST(dayofweek(listdate) + 1 AS INTEGER) AS list_weekday, dayofweek(listdate) IN (0, 6) AS listed_on_weekend,
  CAST(offmktdate - listdate AS INTEGER) AS days_listed
FROM listings
"""

GARAGE_FLAGS_SQL = """
SELECT no, CAST(CASE WHEN contains(garagedescription, 'Attached Garage') THEN 1
  WHEN contains(garagedescription, 'Detached Garage') THEN 0 END AS INTEGER) AS has_attached_garage
FROM listings
"""

ROOF_PIVOT_SQL = """
SELECT no,
""" + ",\n".join(
    f"  CAST(coalesce(list_contains(string_split(roof, ', '), '{t}'), false) AS INTEGER) AS {roof_flag_name(t)}"
    for t in ROOF_TOKENS
) + "\nFROM listings"

SCALED_SQL = """
WITH s AS (SELECT min(daysonmarket)::DOUBLE AS mn, max(daysonmarket)::DOUBLE AS mx, avg(daysonmarket) AS mu,
  stddev_samp(daysonmarket) AS sd, max(yearbuilt) AS ymax FROM listings)
SELECT no, CASE WHEN mx <> mn THEN (daysonmarket - mn) / (mx - mn) END AS scaled_daysonmarket,
  round(CASE WHEN mx <> mn THEN (daysonmarket - mn) / (mx - mn) END * 100, 2) AS pct_daysonmarket,
  CASE WHEN sd <> 0 THEN (daysonmarket - mu) / sd END AS z_daysonmarket,
  CASE WHEN salescloseprice > 0 THEN ln(salescloseprice) END AS log_price,
  CASE WHEN ln(ymax + 1 - yearbuilt) <> 0 THEN 1 / ln(ymax + 1 - yearbuilt) END AS reflected_yearbuilt
FROM listings, s
"""

PRIOR_YEAR_MEDIAN_SQL = """
WITH m AS (SELECT city, CAST(year(listdate) AS INTEGER) + 1 AS list_year, quantile_cont(salescloseprice, 0.5) AS prior_year_median
  FROM listings WHERE salescloseprice IS NOT NULL GROUP BY ALL)
SELECT l.no, l.city, CAST(year(l.listdate) AS INTEGER) AS list_year, m.prior_year_median
FROM listings l LEFT JOIN m ON m.city = l.city AND m.list_year = year(l.listdate)
"""

GAPS_BY_CITY_SQL = """
WITH d AS (SELECT DISTINCT city, listdate FROM listings WHERE listdate IS NOT NULL),
g AS (SELECT city, CAST(listdate - lag(listdate) OVER (PARTITION BY city ORDER BY listdate) AS INTEGER) AS gap_days FROM d)
SELECT city, gap_days, count(*) AS occurrences FROM g WHERE gap_days IS NOT NULL GROUP BY ALL
"""

COHORT_CONTRAST_SQL = """
WITH s AS (SELECT * FROM listings WHERE salescloseprice IS NOT NULL),
q AS (SELECT quantile_cont(livingarea, 0.1) AS q10, quantile_cont(livingarea, 0.9) AS q90 FROM s)
SELECT count(*) FILTER (WHERE livingarea > q90) AS n_hi, count(*) FILTER (WHERE livingarea < q10) AS n_lo,
  avg(salescloseprice) FILTER (WHERE livingarea > q90) AS mean_hi, avg(salescloseprice) FILTER (WHERE livingarea < q10) AS mean_lo,
  avg(salescloseprice) FILTER (WHERE livingarea > q90) - avg(salescloseprice) FILTER (WHERE livingarea < q10) AS gap
FROM s, q
"""

SCENARIO_GRID_SQL = """
SELECT pc AS price_change, cr AS commission_rate, avg(salescloseprice * (1 + pc) * cr) AS mean_commission
FROM listings, (VALUES (-0.10), (-0.05), (0.0), (0.05), (0.10)) p(pc), (VALUES (0.05), (0.06)) c(cr)
WHERE salescloseprice IS NOT NULL GROUP BY ALL
"""

TREND_LINE_SQL = """
SELECT city, count(*) AS n,
  CASE WHEN count(*) >= 2 AND var_pop(livingarea) > 0 THEN regr_slope(salescloseprice, livingarea) END AS slope,
  CASE WHEN count(*) >= 2 AND var_pop(livingarea) > 0 THEN regr_intercept(salescloseprice, livingarea) END AS intercept,
  CASE WHEN count(*) >= 2 AND var_pop(livingarea) > 0 AND var_pop(salescloseprice) > 0 THEN power(corr(livingarea, salescloseprice), 2) END AS r2
FROM listings WHERE salescloseprice IS NOT NULL GROUP BY city
"""

TIME_SPLIT_SQL = """
WITH c AS (SELECT max(offmktdate) - INTERVAL 45 DAY AS cut FROM listings),
s AS (SELECT l.*, c.cut::DATE AS cut, CASE WHEN offmktdate < c.cut THEN 'train'
  WHEN offmktdate >= c.cut AND listdate <= c.cut THEN 'test' END AS split FROM listings l, c)
SELECT no, split, CAST(CASE WHEN split = 'test' THEN cut - listdate ELSE daysonmarket END AS INTEGER) AS known_days
FROM s WHERE split IS NOT NULL
"""

DESCRIBE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS sd, min({c})::DOUBLE AS min,
  max({c})::DOUBLE AS max, CASE WHEN var_pop({c}) > 0 THEN
    avg(power({c} - (SELECT avg({c}) FROM listings), 3)) / power(var_pop({c}), 1.5) END AS skewness FROM listings"""
    for c in DESCRIBE_COLUMNS
)

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) - count({c}) AS nulls, (count(*) - count({c})) / count(*) AS null_share, "
    f"(count(*) - count({c})) / count(*) > 0.6 AS dropped FROM listings"
    for c, _ in EXPECTED_SCHEMA
)

CORRELATIONS_SQL = "WITH p AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n, "
    f"covar_samp({a}, {b}) AS covariance, CASE WHEN var_pop({a}) FILTER (WHERE {b} IS NOT NULL) > 0 AND "
    f"var_pop({b}) FILTER (WHERE {a} IS NOT NULL) > 0 THEN corr({a}, {b}) END AS correlation FROM listings"
    for i, a in enumerate(CORRELATION_COLUMNS) for b in CORRELATION_COLUMNS[i + 1:]
) + """)
SELECT *, CAST(CASE WHEN col_a = 'salescloseprice' THEN row_number() OVER (PARTITION BY col_a ORDER BY abs(correlation) DESC NULLS LAST, col_b) END AS INTEGER) AS target_rank
FROM p
"""

WALKSCORE_JOIN_SQL = """
WITH s AS (SELECT round(latitude, 5)::DECIMAL(12,5) AS lat, round(longitude, 5)::DECIMAL(12,5) AS lon, max(walkscore) AS walkscore FROM walkscores GROUP BY ALL)
SELECT no, latitude, longitude, walkscore
FROM listings LEFT JOIN s ON lat = round(latitude, 5)::DECIMAL(12,5) AND lon = round(longitude, 5)::DECIMAL(12,5)
"""

FEATURE_TABLE_SQL = "WITH w AS (" + WALKSCORE_JOIN_SQL + "), p AS (" + PRIOR_YEAR_MEDIAN_SQL + "), g AS (" + GARAGE_FLAGS_SQL + """)
SELECT no, coalesce((sqftbelowground + sqftaboveground)::DOUBLE, -1) AS total_sqft,
  coalesce(listprice / nullif(sqftbelowground + sqftaboveground, 0), -1) AS price_per_sqft,
  coalesce(1000.0::DOUBLE * bathstotal / nullif(sqftbelowground + sqftaboveground, 0), -1) AS baths_per_1000sqft,
  coalesce(43560 * acres, -1) AS lot_sqft, coalesce(taxes / nullif(listprice, 0), -1) AS tax_to_list,
  coalesce(bedrooms::DOUBLE / nullif(bathstotal, 0), -1) AS bed_to_baths,
  CASE WHEN contains(roof, 'Age Over 8 Years') THEN 1 WHEN contains(roof, 'Age 8 Years or Less') THEN 0 ELSE -1 END AS old_roof,
  coalesce(has_attached_garage, -1) AS has_attached_garage, CAST(dayofweek(listdate) + 1 AS INTEGER) AS list_weekday,
  coalesce(prior_year_median, -1) AS prior_year_median, coalesce(walkscore, -1) AS walkscore, salescloseprice
FROM listings LEFT JOIN w USING (no) LEFT JOIN p USING (no) LEFT JOIN g USING (no)
"""

ADDRESS_PARTS_SQL = """
WITH w AS (SELECT no, streetaddress, list_filter(regexp_split_to_array(streetaddress, '[\\x20\\x09-\\x0D]+'), lambda x: x <> '') AS w FROM listings)
SELECT no, w[1] AS first_word, w[-1] AS last_word, CASE WHEN len(w) > 0 THEN coalesce(array_to_string(w[:-2], ' '), '') END AS all_but_last, reverse(streetaddress) AS reversed FROM w
"""
