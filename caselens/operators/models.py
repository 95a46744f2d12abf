"""Learned checks on the keyword rules, with Spark ML.

Both models use hashed character n-grams (no vocabulary pass, so the feature
width is fixed however large the corpus grows) and train a distributed
linear model.  A fixed slice of files, chosen by a hash of the file name,
is never trained on, so quality can be measured on it.

* Outcome: predicts the reviewed outcome from the whole main text, with the
  sentences that speak about the claims (支持, 驳回, 诉请, 诉讼请求) and the
  rule outcome as extra features, so the model starts from the rules and
  learns where reviewers disagree with them.
* Cause of action: fills in a missing or furniture cause from the title and
  the main text.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, NGram, OneHotEncoder, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caselens.functions import rules as R
from caselens.session import scratch_dir

FURNITURE_CAUSE = "点击了解更多"  # "click for more": page furniture, not a cause
HASH_FEATURES = 1 << 12


def held_out(file_col: str, digits: str) -> F.Column:
    """Files whose SHA-256 of the name starts with one of ``digits``."""
    return F.substring(F.sha2(F.col(file_col), 256), 1, 1).isin(*digits)


def fit(stages: list, train: DataFrame) -> PipelineModel:
    """Fit a pipeline and return it as read back from the checkpoint folder.
    A fresh model of two classes holds its training summary and with it the
    session, which tasks can't get once the session has observed a table; the
    saved one holds only what it learned."""
    path = scratch_dir(train.sparkSession, "model")
    Pipeline(stages=stages).fit(train).save(path)
    return PipelineModel.load(path)


def _ngram_stages(text_col: str, prefix: str, sizes=(2, 3)):
    chars = RegexTokenizer(inputCol=text_col, outputCol=f"{prefix}_chars", pattern="", gaps=True,
                           toLowercase=False, minTokenLength=1)
    stages, outs = [chars], []
    for n in sizes:
        grams = NGram(n=n, inputCol=f"{prefix}_chars", outputCol=f"{prefix}_g{n}")
        tf = HashingTF(inputCol=f"{prefix}_g{n}", outputCol=f"{prefix}_tf{n}", numFeatures=HASH_FEATURES)
        stages += [grams, tf]
        outs.append(f"{prefix}_tf{n}")
    return stages, outs


# -- outcome -----------------------------------------------------------------
# Words that mark a sentence as ruling on the claims.
CLAIM_WORDS = ("支持", "驳回", "诉请", "诉讼请求")


def claim_sentences(text: F.Column) -> F.Column:
    """The sentences of a judgment that rule on the claims.  Splitting at
    full stops and line breaks and keeping sentences with a claim word is
    linear in the text; a single unanchored pattern would rescan long
    sentences from every position."""
    sentences = F.split(text, "[。\n]", -1)
    keep = F.filter(sentences, lambda x: F.exists(F.array(*[F.lit(w) for w in CLAIM_WORDS]), lambda w: x.contains(w)))
    return F.array_join(keep, "。")


def outcome_features(docs: DataFrame) -> DataFrame:
    """``docs`` has source_file and text; adds the rule outcome and the
    claim sentences to the text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("source_file", R.outcome(text).alias("rule_outcome"), claim_sentences(text).alias("ruling"), text.alias("text"))


def _indexed(train: DataFrame, col: str):
    indexer = StringIndexer(inputCol=col, outputCol="label", handleInvalid="skip").fit(train)
    return indexer.transform(train), list(indexer.labels)


def train_outcome_model(train: DataFrame):
    """Fit on rows with ``label_text`` (the reviewed outcome); returns the
    fitted pipeline and its class labels."""
    train, labels = _indexed(train, "label_text")
    gram_stages, gram_cols = _ngram_stages("ruling", "r")
    text_stages, text_cols = _ngram_stages("text", "t")
    stages = [
        StringIndexer(inputCol="rule_outcome", outputCol="rule_idx", handleInvalid="keep",
                      stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=["rule_idx"], outputCols=["rule_vec"], handleInvalid="keep"),
        *gram_stages,
        *text_stages,
        VectorAssembler(inputCols=["rule_vec", *gram_cols, *text_cols], outputCol="features"),
        LogisticRegression(maxIter=40, regParam=0.02, elasticNetParam=0.0, family="multinomial"),
    ]
    return fit(stages, train), labels


def predict_outcomes(fitted, docs: DataFrame) -> DataFrame:
    """source_file, predicted_outcome and confidence (the top class
    probability) for every row of ``docs``."""
    model, labels = fitted
    scored = model.transform(docs)
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_outcome", labels=labels)
    return to_label.transform(scored).select(
        "source_file",
        "predicted_outcome",
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )


# -- cause of action -----------------------------------------------------------
def cause_features(docs: DataFrame) -> DataFrame:
    """``docs`` has source_file, title and text; the model reads the title
    and the whole main text, never the cause element."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.withColumn("cause_text", F.concat_ws("\n", F.coalesce(F.col("title"), F.lit("")), text))


def train_cause_model(train: DataFrame):
    train, labels = _indexed(train, "cause")
    gram_stages, gram_cols = _ngram_stages("cause_text", "c", sizes=(2, 3, 4))
    stages = [
        *gram_stages,
        VectorAssembler(inputCols=gram_cols, outputCol="features"),
        NaiveBayes(modelType="multinomial", smoothing=0.1),
    ]
    return fit(stages, train), labels


def predict_causes(fitted, docs: DataFrame) -> DataFrame:
    model, labels = fitted
    scored = model.transform(docs)
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_cause", labels=labels)
    return to_label.transform(scored)


def cause_vocabulary(train: DataFrame) -> DataFrame:
    """Causes seen in training with how often each was seen."""
    return train.groupBy("cause").agg(F.count("*").alias("seen"))


def match_titles(docs: DataFrame, vocab: DataFrame) -> DataFrame:
    """The longest learned cause named in each title (ties: the cause seen
    most often, then the smaller name); NULL when the title names none.

    Titles of judgments name their cause ("甲与乙<cause>一审民事判决书"), and
    longest-match keeps 买卖合同纠纷 from being read as 合同纠纷.  Every part
    of a title that is as long as some cause is looked up by equality."""
    lengths = [r.n for r in vocab.select(F.length("cause").alias("n")).distinct().collect()]
    at = docs.select("source_file", "title", F.explode(F.sequence(F.lit(1), F.greatest(F.length("title"), F.lit(1)))).alias("at"))
    parts = at.select("source_file", F.explode(F.array(*[F.col("title").substr(F.col("at"), F.lit(n)) for n in sorted(lengths)])).alias("cause"))
    hits = parts.distinct().join(vocab, "cause")
    best = hits.groupBy("source_file").agg(
        F.max(F.struct(F.length("cause").alias("len"), F.col("seen"), (-F.hash("cause")).alias("h"), "cause")).alias("_b")
    )
    return best.select("source_file", F.col("_b.cause").alias("title_cause"))
