"""Licence notices in texts: a trained paragraph classifier, confirmed by templates.

A logistic regression over single words and word pairs tells the licence
family of a paragraph, with a class for anything else whose probability is
calibrated on variants that the classifier has not seen.  A prediction
counts once the paragraph's word pairs are largely those of the family's
templates, and it has a term that tells the family from its relatives.  Everything runs as DataFrame and MLlib operations.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veldcast.llm import corpus
from veldcast.llm.licence_texts import LICENCE_PARAGRAPHS, OTHER_PARAGRAPHS, TELLING_TERMS

FAMILIES = ["other", *LICENCE_PARAGRAPHS]
FEATURES = 1 << 14
#: Altered copies of each template to train on, and corpus paragraphs for the class of all else.
VARIANTS = 60
MAX_OTHER = 5_000
#: Share of a paragraph's word pairs that the family's templates must have.
CONFIRMED_SHARE = 0.6


def words_of(text: Column) -> Column:
    """Lower-case words; version numbers and hyphenated names stay whole."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+(?:[.-][\p{L}\p{N}]+)*+"), F.lit(0))


def pairs_of(words: str) -> Column:
    """Neighbouring words of an array column; a single word has none."""
    but_one = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, F.lit(1), but_one), F.slice(words, F.lit(2), but_one), lambda a, b: F.concat_ws(" ", a, b))


def with_terms(paragraphs: DataFrame) -> DataFrame:
    """Adds ``pairs`` and ``terms`` (words and pairs) of the column ``words``."""
    return paragraphs.withColumn("pairs", pairs_of("words")).withColumn("terms", F.concat("words", "pairs"))


def paragraphs_of(docs: DataFrame) -> DataFrame:
    """Every line with a word: ``doc_id``, ``paragraph`` (its number from 0) and ``words``."""
    lines = corpus.texts(docs).select("doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "line"))
    worded = lines.filter(F.col("line").rlike(r"[\p{L}\p{N}]"))
    return worded.select("doc_id", "paragraph", words_of(F.col("line")).alias("words"))


def templates(spark: SparkSession) -> DataFrame:
    """``family`` and its templates' word pairs: one row for each family."""
    rows = [(family, text) for family, texts in LICENCE_PARAGRAPHS.items() for text in texts]
    known = spark.createDataFrame(rows, "family string, text string").withColumn("words", words_of(F.col("text")))
    return known.groupBy("family").agg(F.array_distinct(F.flatten(F.collect_list(pairs_of("words")))).alias("template_pairs"))


def variants(spark: SparkSession) -> DataFrame:
    """Training paragraphs: copies of the templates that lack a beginning, an end or single words."""
    rows = [(family, text) for family, texts in [*LICENCE_PARAGRAPHS.items(), ("other", OTHER_PARAGRAPHS)] for text in texts]
    copies = spark.createDataFrame(rows, "family string, text string").select(
        "family", words_of(F.col("text")).alias("all"), F.explode(F.sequence(F.lit(0), F.lit(VARIANTS - 1))).alias("copy")
    )
    spare = F.size("all") - F.least(F.size("all"), F.lit(5))
    first = F.when(F.col("copy") % 3 == 1, F.pmod(F.xxhash64("all", "copy"), spare + 1)).otherwise(0).cast("int")
    last = F.when(F.col("copy") % 3 == 2, F.pmod(F.xxhash64("copy", "all"), spare + 1)).otherwise(0).cast("int")
    part = F.slice("all", first + 1, F.size("all") - first - last)
    lost = F.filter("part", lambda word, i: (F.col("copy") < 3) | (F.pmod(F.xxhash64(word, i, "copy"), F.lit(12)) != 0))
    return copies.withColumn("part", part).select("family", "copy", lost.alias("words")).filter(F.size("words") > 0)


def other_paragraphs(docs: DataFrame, known: DataFrame) -> DataFrame:
    """At most MAX_OTHER paragraphs of the corpus that share hardly any word pair with a template."""
    template_pairs = F.array(*[F.lit(pair) for row in known.collect() for pair in row["template_pairs"]])
    drawn = paragraphs_of(docs.limit(MAX_OTHER)).limit(MAX_OTHER).withColumn("pairs", pairs_of("words"))
    clear = drawn.filter(F.size(F.array_intersect("pairs", template_pairs)) * 10 <= F.size("pairs"))
    return clear.select(F.lit("other").alias("family"), F.pmod(F.xxhash64("words"), F.lit(VARIANTS)).cast("int").alias("copy"), "words")


def train(docs: DataFrame) -> tuple[PipelineModel, LogisticRegressionModel]:
    """The family classifier, and the calibration of its chance that a paragraph is a licence at all."""
    spark = docs.sparkSession
    examples = with_terms(variants(spark).unionByName(other_paragraphs(docs, templates(spark))))
    number = F.array_position(F.array(*[F.lit(f) for f in FAMILIES]), F.col("family")) - 1
    examples = examples.withColumn("label", number.cast("double")).persist()
    hashed = HashingTF(numFeatures=FEATURES, binary=True, inputCol="terms", outputCol="features")
    regression = LogisticRegression(maxIter=40, regParam=0.002, family="multinomial")
    classifier = Pipeline(stages=[hashed, regression]).fit(examples.filter("copy % 5 != 4"))
    unseen = margins(classifier.transform(examples.filter("copy % 5 = 4"))).withColumn("label", (F.col("family") != "other").cast("double"))
    calibration = LogisticRegression(maxIter=40, regParam=0.01, featuresCol="margin", probabilityCol="known", rawPredictionCol="raw", predictionCol="is_known").fit(unseen)
    examples.unpersist()
    return classifier, calibration


def margins(predicted: DataFrame) -> DataFrame:
    """Adds ``margin``: how far the likeliest family's score is above that of the class ``other``."""
    scores = vector_to_array("rawPrediction")
    ahead = F.array_max(F.slice(scores, 2, len(FAMILIES) - 1)) - F.get(scores, F.lit(0))
    return VectorAssembler(inputCols=["ahead"], outputCol="margin").transform(predicted.withColumn("ahead", ahead))


def find_licences(docs: DataFrame) -> DataFrame:
    """Paragraphs that are licence notices.

    Returns ``doc_id``, ``paragraph`` (line number from 0), ``family``,
    ``probability`` (calibrated chance of being a licence), ``template_share``
    and ``confirmed``.  Unconfirmed rows read like a licence but not like the
    family's templates, or lack what tells it from its relatives.  A null text is empty and has no paragraphs; repeated
    rows are scanned each; other columns are ignored.
    """
    classifier, calibration = train(docs)
    scored = margins(classifier.transform(with_terms(paragraphs_of(docs))))
    known = calibration.transform(scored).withColumn("probability", F.get(vector_to_array("known"), F.lit(1)))
    scores = F.slice(vector_to_array("rawPrediction"), 2, len(FAMILIES) - 1)
    family = F.get(F.array(*[F.lit(f) for f in FAMILIES[1:]]), (F.array_position(scores, F.array_max(scores)) - 1).cast("int"))
    likely = known.filter("probability >= 0.5").withColumn("family", family)
    share = F.size(F.array_intersect("pairs", "template_pairs")) / F.greatest(F.size(F.array_distinct("pairs")), F.lit(1))
    # one row for each licence family: small whatever the corpus
    compared = likely.join(F.broadcast(templates(docs.sparkSession)), "family").withColumn("template_share", share)
    told = F.lit(True)
    for name, telling in TELLING_TERMS.items():
        told = told & ((F.col("family") != name) | F.arrays_overlap("terms", F.array(*[F.lit(term) for term in telling])))
    return compared.select(
        "doc_id", "paragraph", "family", "probability", "template_share", ((F.col("template_share") >= CONFIRMED_SHARE) & told).alias("confirmed")
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in the ``documents`` table."""
    return find_licences(corpus.documents(spark, data_dir))
