"""Learned models: a non-spam page scorer and a query language model.

The page scorer is a Spark ML pipeline (tokenizer, hashed term counts,
IDF weighting, logistic regression) trained on allow-list membership: the
allow-list is the spam label.  The language model is an interpolated bigram
model whose counts are ordinary DataFrame aggregates.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasemill.functions.html import decode_payload
from phrasemill.functions.text import split_terms
from phrasemill.operators.archive import responses
from phrasemill.operators.pages import POSITION

HASH_FEATURES = 1 << 18


def labelled_pages(records: DataFrame, id_lines: DataFrame) -> DataFrame:
    """One capture per page ID of response records with a non-empty body:
    ``trec_id``, ``doc`` (URL and page text), ``label`` and ``is_test``."""
    decoded = (responses(records).where(F.col("trec_id").isNotNull())
               .select(*POSITION, "trec_id", "target_uri",
                       decode_payload("payload").getField("html").alias("html"))
               .where(F.col("html").isNotNull() & (F.col("html") != "")))
    first = decoded.groupBy("trec_id").agg(
        F.min_by(F.struct("target_uri", "html"), F.struct(*POSITION)).alias("p"))
    listed = id_lines.select("trec_id").distinct().withColumn("listed", F.lit(1.0))
    doc = F.concat_ws(" ", F.regexp_replace(F.coalesce("p.target_uri", F.lit("")),
                                            r"[^A-Za-z0-9]+", " "), F.col("p.html"))
    return (first.join(listed, "trec_id", "left")
            .select("trec_id", doc.alias("doc"),
                    F.coalesce("listed", F.lit(0.0)).alias("label"),
                    F.substring(F.sha2("trec_id", 256), 1, 1).isin("0", "1", "2", "3")
                    .alias("is_test")))


def spam_pipeline() -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol="doc", outputCol="tokens", pattern="[^a-z0-9]+",
                       toLowercase=True, minTokenLength=2),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=HASH_FEATURES),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50,
                           regParam=0.01, elasticNetParam=0.0),
    ])


def train_spam_model(pages: DataFrame) -> PipelineModel:
    """Fit the scorer on training pages only."""
    return spam_pipeline().fit(pages.where(~F.col("is_test")))


def score_pages(model: PipelineModel, pages: DataFrame) -> DataFrame:
    """(trec_id, score): the probability that a page is listed."""
    scored = model.transform(pages)
    return scored.select("trec_id", vector_to_array("probability")[1].alias("score"))


def spam_page_classifier(records: DataFrame, id_lines: DataFrame,
                         model_path: str | None = None) -> DataFrame:
    """Train on training pages, save the model (when a path is given) and
    score the test pages."""
    pages = labelled_pages(records, id_lines).checkpoint()
    model = train_spam_model(pages)
    if model_path:
        model.write().overwrite().save(model_path)
    return score_pages(model, pages.where(F.col("is_test")))


# -- query language model ---------------------------------------------------

BOS, EOS = "<s>", "</s>"


def _tokens(queries: DataFrame) -> DataFrame:
    """(sentence tokens, weight) with sentence boundary markers."""
    terms = split_terms(F.lower("text"))
    return queries.select(F.concat(F.array(F.lit(BOS)), terms, F.array(F.lit(EOS))).alias("t"),
                          F.col("cnt").alias("weight"))


def _bigrams(tokens: DataFrame) -> DataFrame:
    n = F.size("t")
    pairs = F.zip_with(F.slice("t", 1, n - 1), F.slice("t", 2, n - 1),
                       lambda a, b: F.struct(a.alias("v"), b.alias("w")))
    return tokens.select(F.explode(pairs).alias("p"), "weight") \
        .select(F.col("p.v").alias("v"), F.col("p.w").alias("w"), "weight")


def bigram_perplexity(train: DataFrame, test: DataFrame, lam: float = 0.7) -> DataFrame:
    """Perplexity of unigram and interpolated bigram models on weighted
    test queries: one row per model order.

    P1(w) is the add-one unigram model over the training vocabulary plus an
    unknown word; P2(w | v) = lam * c(v, w) / c(v) + (1 - lam) * P1(w),
    or P1(w) alone after a v that training never saw.
    Sentence boundaries are tokens, so the end of a query is predicted too.
    Train and test are ``(text, cnt)`` count tables.
    """
    train_bi = _bigrams(_tokens(train))
    uni = train_bi.groupBy(F.col("w").alias("tok")).agg(F.sum("weight").alias("c"))
    history = train_bi.groupBy("v").agg(F.sum("weight").alias("cv"))
    pair = train_bi.groupBy("v", "w").agg(F.sum("weight").alias("cvw"))
    totals = uni.agg(F.sum("c").alias("n_tokens"), F.count(F.lit(1)).alias("vocab")) \
        .withColumn("_one", F.lit(1))
    test_bi = _bigrams(_tokens(test)).groupBy("v", "w").agg(F.sum("weight").alias("weight"))
    known = uni.select(F.col("tok").alias("w"), F.col("c").alias("cw"))
    scored = (test_bi.join(known, "w", "left")
              .join(history, "v", "left")
              .join(pair, ["v", "w"], "left")
              .withColumn("_one", F.lit(1)).join(F.broadcast(totals), "_one"))
    p_uni = (F.coalesce("cw", F.lit(0)) + 1) / (F.col("n_tokens") + F.col("vocab") + 1)
    p_bi = F.coalesce("cvw", F.lit(0)) / F.col("cv")
    p = F.when(F.col("cv") > 0, F.lit(lam) * p_bi + F.lit(1 - lam) * p_uni).otherwise(p_uni)
    weight = F.sum("weight")
    stats = scored.agg(
        F.first("n_tokens").cast("long").alias("train_tokens"),
        F.first("vocab").cast("long").alias("vocabulary"),
        weight.cast("long").alias("test_tokens"),
        (F.sum(F.when(F.col("cw").isNull(), F.col("weight")).otherwise(0)) / weight)
        .alias("oov_rate"),
        F.exp(-F.sum(F.col("weight") * F.log(p_uni)) / weight).alias("ppl1"),
        F.exp(-F.sum(F.col("weight") * F.log(p)) / weight).alias("ppl2"))
    by_order = F.array(F.struct(F.lit(1).alias("order"), F.col("ppl1").alias("perplexity")),
                       F.struct(F.lit(2).alias("order"), F.col("ppl2").alias("perplexity")))
    return stats.select(F.inline(by_order), "train_tokens", "vocabulary", "test_tokens",
                        "oov_rate")
