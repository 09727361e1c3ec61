"""Short-post jobs: tokens, term weights, word counts, repost and mention networks, spam models.

Posts carry an author handle, posting and receiving times, free text and a partial spam
label.  Network jobs turn reposts ('RT @name: ...') and @-mentions into weighted edge tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.columns import hash_uniform
from kestrel.operators import relational, text
from kestrel.operators.graph import build, cliques, reach, structure
from kestrel.operators.graph.louvain import louvain
from kestrel.operators.iterate import cut_lineage
from kestrel.sources import read_table

# Posts before this instant form the first load batch.
BATCH_CUT = dt.datetime(2024, 7, 1)


def load(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posts")


def tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    p = load(spark, data_dir).select("post_id", text.letter_tokens("text").alias("tokens"))
    return p.withColumn("n_tokens", F.size("tokens"))


def tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = load(spark, data_dir).select("post_id", text.letter_tokens("text").alias("tokens"))
    return text.term_frequencies(docs, "post_id", "tokens")


def word_count(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    words = load(spark, data_dir).select(F.explode(text.whitespace_words("text")).alias("word"))
    stops = [F.lit(w) for w in text.STOP_WORDS]
    kept = words.where(~F.lower("word").isin(*stops))
    counts = kept.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return relational.top_k(counts, [F.desc("n"), F.asc("word")], k).select("rank", "word", "n")


def repost_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    p = load(spark, data_dir).select(F.col("screen_name").alias("src"), text.repost_target("text").alias("dst"))
    return p.where(F.col("dst").isNotNull()).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))


def mention_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    p = load(spark, data_dir).where(~text.is_repost("text"))
    m = p.select(F.col("screen_name").alias("src"), F.explode(text.mentions("text")).alias("dst"))
    return m.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))


def mention_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    e = mention_graph(spark, data_dir).where(F.col("src") != F.col("dst")).select("src", "dst")
    outd = e.groupBy(F.col("src").alias("account")).agg(F.count(F.lit(1)).alias("out_degree"))
    ind = e.groupBy(F.col("dst").alias("account")).agg(F.count(F.lit(1)).alias("in_degree"))
    j = ind.join(outd, on="account", how="full")
    return j.select(
        "account", F.coalesce("in_degree", F.lit(0)).alias("in_degree"), F.coalesce("out_degree", F.lit(0)).alias("out_degree")
    ).withColumn("io_ratio", F.try_divide(F.col("in_degree").cast("double"), F.col("out_degree").cast("double")))


def repost_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Louvain communities of who reposts whom, with their sizes; each is named by its first member."""
    und = build.undirected_simple(repost_graph(spark, data_dir))
    found = cut_lineage(louvain(und, build.endpoint_vertices(und, "a", "b")))
    sizes = found.groupBy("community").agg(F.count(F.lit(1)).alias("members"))
    return found.join(sizes, on="community").select(F.col("id").alias("account"), "community", "members")


def most_followed(links: DataFrame) -> DataFrame:
    """The account, or accounts, to which most different accounts link."""
    return relational.rows_at_max(links.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("n")), "n").select("id")


def repost_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who reposted whom among all accounts within two reposts of the most reposted one."""
    links = repost_graph(spark, data_dir).where("src != dst")
    return reach.ego_networks(links, most_followed(links), 2).select("centre", "src", "dst", F.col("weight").alias("reposts"), "src_steps", "dst_steps")


def mention_circle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions among the most mentioned account and those that form cliques of three with it."""
    links = mention_graph(spark, data_dir).where("src != dst")
    circle = cliques.clique_circles(build.undirected_simple(links), most_followed(links))
    end = lambda name: circle.select("centre", F.col("id").alias(name))
    return links.join(end("src"), on="src").join(end("dst"), on=["centre", "dst"]).select("centre", "src", "dst", F.col("weight").alias("mentions"))


def network_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, density, reciprocity, degree assortativity and in/out ratios of the repost and the mention network."""
    rows = []
    for name, graph in (("repost", repost_graph), ("mention", mention_graph)):
        links = build.directed_simple(graph(spark, data_dir))
        out, into = (links.groupBy(F.col(end).alias("id")).agg(F.count(F.lit(1)).alias(f"{end}_links")) for end in ("src", "dst"))
        ratio = F.col("dst_links") / F.col("src_links")
        accounts = out.join(into, on="id", how="full").agg(F.count(F.lit(1)).alias("accounts"), F.avg(ratio).alias("mean_io_ratio"), F.percentile(ratio, 0.5).alias("median_io_ratio"))
        mutual = links.join(links.select(F.col("src").alias("dst"), F.col("dst").alias("src"), F.lit(1).alias("back")), on=["src", "dst"], how="left")
        counts = mutual.agg(F.count(F.lit(1)).alias("links"), F.avg(F.coalesce("back", F.lit(0))).alias("reciprocity"))
        degrees = links.join(out.withColumnRenamed("id", "src"), on="src").join(into.withColumnRenamed("id", "dst"), on="dst")
        r = structure.edge_pearson(degrees, "src_links", "dst_links").select(F.col("r").alias("degree_assortativity"))
        n = F.col("accounts").cast("double")
        # One row each.
        rows.append(accounts.crossJoin(counts).crossJoin(r).select(
            F.lit(name).alias("network"), "accounts", "links", F.try_divide(F.col("links").cast("double"), n * (n - 1)).alias("density"),
            "reciprocity", "degree_assortativity", "mean_io_ratio", "median_io_ratio"))
    return rows[0].unionByName(rows[1])


def dedupe_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    p = load(spark, data_dir)
    first = relational.first_per_key(p.select("screen_name", "text", "posted_at", "post_id"),
                                     ["screen_name", "text"], ["posted_at", "post_id"], count_as="n_copies")
    return first.select("post_id", "screen_name", "n_copies")


def batch_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row ids for two load batches; the second continues above the first batch's maximum."""
    p = load(spark, data_dir)
    cut = F.lit(BATCH_CUT).cast("timestamp_ntz")
    # Stored, so that the maximum and the output speak of the same ids.
    b1 = cut_lineage(relational.with_row_ids(p.where(F.col("posted_at") < cut).select("post_id")))
    top = b1.agg(F.max("row_id").alias("_top"))
    b2 = relational.with_row_ids(p.where(~(F.col("posted_at") < cut)).select("post_id"))
    b2 = b2.crossJoin(F.broadcast(top)).select(
        "post_id", (F.col("row_id") + F.coalesce(F.col("_top"), F.lit(-1)) + 1).alias("row_id"))
    return b1.select("post_id", F.lit(1).alias("batch"), "row_id").unionByName(
        b2.select("post_id", F.lit(2).alias("batch"), "row_id"))


# --------------------------------------------------------------------------- spam models

def _text_stages(counts_only: bool = False, num_features: int = 1 << 18):
    """Tokenise like ``text.letter_tokens``, drop stop words, then either exact token counts
    over the vocabulary of all terms (count models) or hashed term counts weighted by IDF."""
    from pyspark.ml.feature import IDF, CountVectorizer, HashingTF, RegexTokenizer, StopWordsRemover

    stages = [
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}]+", gaps=True, toLowercase=True, minTokenLength=1),
        StopWordsRemover(inputCol="words", outputCol="tokens", stopWords=list(text.STOP_WORDS), caseSensitive=True),
    ]
    if counts_only:
        stages.append(CountVectorizer(inputCol="tokens", outputCol="features", minDF=1.0, vocabSize=(1 << 31) - 1))
    else:
        stages += [HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features), IDF(inputCol="tf", outputCol="features")]
    return stages


def labelled(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    p = load(spark, data_dir).where(F.col("is_spam").isNotNull())
    u = hash_uniform(seed, "post_id")
    return p.withColumn("label", F.col("is_spam").cast("double")).withColumn("held_out", u >= F.lit(0.8))


def spam_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens -> stop words -> hashed counts -> IDF -> logistic model, fitted as one pipeline
    on every labelled post; returns spam probability and label for each unlabelled post."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import vector_to_array

    train = load(spark, data_dir).where(F.col("is_spam").isNotNull()).withColumn("label", F.col("is_spam").cast("double"))
    model = Pipeline(stages=_text_stages() + [LogisticRegression(regParam=0.01, maxIter=100)]).fit(train)
    todo = load(spark, data_dir).where(F.col("is_spam").isNull())
    pred = model.transform(todo)
    prob = vector_to_array("probability")[1]
    return pred.select("post_id", prob.alias("probability"), (prob >= 0.5).cast("int").alias("prediction"))


def spam_holdout(spark: SparkSession, data_dir: str, estimator, counts_only: bool = True, seed: int = 42) -> DataFrame:
    """Fit on labelled posts outside the held-out share; predict the held-out ones."""
    from pyspark.ml import Pipeline

    data = labelled(spark, data_dir, seed)
    stages = _text_stages(counts_only) + [estimator]
    model = Pipeline(stages=stages).fit(data.where(~F.col("held_out")))
    pred = model.transform(data.where(F.col("held_out")))
    return pred.select("post_id", "is_spam", F.col("prediction").cast("int").alias("prediction"))


def spam_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    from pyspark.ml.classification import NaiveBayes

    return spam_holdout(spark, data_dir, NaiveBayes(modelType="multinomial", smoothing=1.0))


def spam_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    from pyspark.ml.classification import LinearSVC

    return spam_holdout(spark, data_dir, LinearSVC(maxIter=50, regParam=0.01))


# --------------------------------------------------------------------------- the same results in SQL (DuckDB)

_STOPS_SQL = "[" + ", ".join(f"'{w}'" for w in text.STOP_WORDS) + "]"

_TOKENS_SQL = f"""
t AS (SELECT post_id, list_filter(regexp_split_to_array(lower(regexp_replace(text, '[^\\p{{L}}]', ' ', 'g')), '\\s+'),
        lambda x: x <> '' AND NOT list_contains({_STOPS_SQL}, x)) AS tokens FROM posts)
"""

TOKENS_SQL = "WITH " + _TOKENS_SQL + "SELECT post_id, tokens, CAST(len(tokens) AS INTEGER) AS n_tokens FROM t"

TF_IDF_SQL = "WITH " + _TOKENS_SQL + """,
e AS (SELECT post_id, unnest(tokens) AS term FROM t),
tf AS (SELECT post_id, term, CAST(count(*) AS INTEGER) AS tf FROM e GROUP BY ALL),
d AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
n AS (SELECT count(*) AS n FROM posts)
SELECT post_id, term, tf, df, tf * ln((n + 1) / (df + 1)) AS tf_idf FROM tf JOIN d USING (term), n
"""

WORD_COUNT_SQL = f"""
WITH w AS (SELECT unnest(regexp_split_to_array(text, '\\s+')) AS word FROM posts),
c AS (SELECT word, count(*) AS n FROM w WHERE word <> '' AND NOT list_contains({_STOPS_SQL}, lower(word)) GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n FROM c QUALIFY rank <= 10
"""

REPOST_GRAPH_SQL = """
WITH s AS (SELECT screen_name, regexp_replace(text, '^\\s+', '') AS t FROM posts)
SELECT screen_name AS src, regexp_extract(t, '^RT @([A-Za-z0-9_]+)', 1) AS dst, count(*) AS weight
FROM s WHERE starts_with(t, 'RT @') AND regexp_extract(t, '^RT @([A-Za-z0-9_]+)', 1) <> '' GROUP BY ALL
"""

MENTION_GRAPH_SQL = """
WITH s AS (SELECT screen_name, text FROM posts WHERE NOT starts_with(regexp_replace(text, '^\\s+', ''), 'RT @')),
m AS (SELECT screen_name AS src, unnest(regexp_extract_all(text, '@([A-Za-z0-9_]+)', 1)) AS dst FROM s)
SELECT src, dst, count(*) AS weight FROM m GROUP BY ALL
"""

MENTION_ROLES_SQL = "WITH g AS (" + MENTION_GRAPH_SQL + """), e AS (SELECT DISTINCT src, dst FROM g WHERE src <> dst),
a AS (SELECT src AS account FROM e UNION SELECT dst FROM e)
SELECT account, (SELECT count(*) FROM e WHERE dst = account) AS in_degree, (SELECT count(*) FROM e WHERE src = account) AS out_degree,
  CASE WHEN (SELECT count(*) FROM e WHERE src = account) > 0 THEN
    (SELECT count(*) FROM e WHERE dst = account)::DOUBLE / (SELECT count(*) FROM e WHERE src = account) END AS io_ratio
FROM a
"""

DEDUPE_REPEATS_SQL = """
SELECT arg_min(post_id, (posted_at, post_id)) AS post_id, screen_name, count(*) AS n_copies FROM posts GROUP BY screen_name, text
"""

_NET = "SELECT DISTINCT src, dst FROM ({}) WHERE src <> dst"

NETWORK_COMPARE_SQL = " UNION ALL ".join(f"""
SELECT * FROM (
  WITH e AS ({_NET.format(graph)}),
  o AS (SELECT src AS id, count(*) AS k FROM e GROUP BY 1), i AS (SELECT dst AS id, count(*) AS k FROM e GROUP BY 1),
  a AS (SELECT i.k / o.k::DOUBLE AS io FROM o FULL JOIN i USING (id))
  SELECT '{name}' AS network, (SELECT count(*) FROM a) AS accounts, (SELECT count(*) FROM e) AS links,
    (SELECT count(*) FROM e) / nullif((SELECT count(*) FROM a) * ((SELECT count(*) FROM a) - 1), 0)::DOUBLE AS density,
    (SELECT avg(CASE WHEN EXISTS (SELECT 1 FROM e r WHERE r.src = e.dst AND r.dst = e.src) THEN 1.0 ELSE 0.0 END) FROM e) AS reciprocity,
    (SELECT CASE WHEN var_pop(o.k) > 0 AND var_pop(i.k) > 0 THEN corr(o.k, i.k) END FROM e JOIN o ON o.id = e.src JOIN i ON i.id = e.dst) AS degree_assortativity,
    (SELECT avg(io) FROM a) AS mean_io_ratio, (SELECT quantile_cont(io, 0.5) FROM a) AS median_io_ratio)
""" for name, graph in (("repost", REPOST_GRAPH_SQL), ("mention", MENTION_GRAPH_SQL)))

REPOST_SPREAD_SQL = "WITH g AS (" + REPOST_GRAPH_SQL + """), e AS (SELECT * FROM g WHERE src <> dst),
n AS (SELECT dst AS centre, count(*) AS k FROM e GROUP BY 1), c AS (SELECT centre FROM n WHERE k = (SELECT max(k) FROM n)),
one AS (SELECT centre, src AS id FROM c JOIN e ON dst = centre), two AS (SELECT centre, src AS id FROM one JOIN e ON dst = id),
m AS (SELECT centre, id, CAST(min(steps) AS INTEGER) AS steps
      FROM (SELECT centre, centre AS id, 0 AS steps FROM c UNION ALL SELECT *, 1 FROM one UNION ALL SELECT *, 2 FROM two) GROUP BY ALL)
SELECT a.centre, src, dst, weight AS reposts, a.steps AS src_steps, b.steps AS dst_steps
FROM e JOIN m a ON a.id = src JOIN m b ON b.id = dst AND b.centre = a.centre
"""

MENTION_CIRCLE_SQL = "WITH g AS (" + MENTION_GRAPH_SQL + """), e AS (SELECT * FROM g WHERE src <> dst),
t AS (SELECT src AS a, dst AS b FROM e UNION SELECT dst, src FROM e),
n AS (SELECT dst AS centre, count(*) AS k FROM e GROUP BY 1), c AS (SELECT centre FROM n WHERE k = (SELECT max(k) FROM n)),
p AS (SELECT DISTINCT centre, x.b AS id FROM c JOIN t x ON x.a = centre JOIN t y ON y.a = x.b JOIN t z ON z.a = y.b AND z.b = centre),
m AS (SELECT * FROM p UNION SELECT DISTINCT centre, centre FROM p)
SELECT a.centre, src, dst, weight AS mentions FROM e JOIN m a ON a.id = src JOIN m b ON b.id = dst AND b.centre = a.centre
"""
