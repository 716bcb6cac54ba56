"""A category model for products that arrive without one.

Product names are split into words and hashed into term counts; a
multinomial naive Bayes classifier learns each normalised category from the
products that have one and predicts it for those that do not.  Training and
prediction are Spark ML stages, so both run distributed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.ml.functions import vector_to_array

from tidyframe.functions.text import normalize_name, null_tokens_to_null
from tidyframe.operators.joins import skew_safe_join
from tidyframe.sources.tables import read_table


def labelled_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with a normalised name and normalised category (null when missing)."""
    prod = read_table(spark, data_dir, "products")
    return prod.select(
        "product_id",
        normalize_name("product_name").alias("name_text"),
        null_tokens_to_null("category").alias("category"),
        "product_name",
    )


def category_pipeline(num_features: int = 1 << 16, smoothing: float = 1.0) -> Pipeline:
    """Tokenise names (words and digits), hash to term counts, index labels,
    fit naive Bayes, and map predictions back to category text."""
    tokenizer = RegexTokenizer(inputCol="name_text", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True)
    tf = HashingTF(inputCol="words", outputCol="features", numFeatures=num_features)
    indexer = StringIndexer(inputCol="category", outputCol="label", handleInvalid="skip")
    nb = NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial")
    return Pipeline(stages=[tokenizer, tf, indexer, nb])


def fit_category_model(train: DataFrame) -> PipelineModel:
    """Fit the pipeline on rows with a name and a category."""
    usable = train.where(F.col("category").isNotNull() & F.col("name_text").isNotNull())
    return category_pipeline().fit(usable)


def predict_categories(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Predicted category text and its posterior probability for each row."""
    tokenizer, tf, indexer, nb = model.stages
    # The label indexer only serves training; applying it here would drop unlabelled rows.
    scorer = PipelineModel(stages=[tokenizer, tf, nb])
    scored = scorer.transform(rows.fillna({"name_text": ""}))
    labels = indexer.labels
    to_text = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=labels)
    out = to_text.transform(scored)
    return out.withColumn("confidence", F.array_max(vector_to_array("probability")))


def category_imputation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose category is missing, with the category the model
    predicts from their name and the model's confidence."""
    prod = labelled_products(spark, data_dir)
    model = fit_category_model(prod)
    missing = prod.where(F.col("category").isNull())
    pred = predict_categories(model, missing.drop("category"))
    return pred.select("product_id", "product_name", "predicted_category", "confidence")


def leave_one_out(labelled: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """``(name_text, category, n, predicted)``: what naive Bayes says about each
    row after learning from all others.

    Taking a row's own words and label out of the counts is the same as
    learning anew without it, so one pass judges every row.  Rows equal in name
    and category are ``n`` rows with one answer.  ``labelled`` has a category in
    every row; without other rows there is no prediction.  Equal scores go to
    the category that sorts first.
    """
    rows = labelled.groupBy("name_text", "category").agg(F.count("*").alias("n"))
    text = F.lower(F.coalesce("name_text", F.lit("")))
    rows = rows.withColumn("words", F.filter(F.split(text, r"[^\p{L}\p{N}]+"), lambda w: w != ""))
    rows = rows.withColumn("row", F.struct("name_text", "category")).withColumn("length", F.size("words"))
    words = rows.select("row", "n", "length", F.explode("words").alias("word")).groupBy("row", "n", "length", "word").agg(F.count("*").alias("times"))

    # Per word, how often each category has it.  There are few categories, so a word's counts are one small row.
    per_word = words.groupBy("word", F.col("row.category").alias("label")).agg(F.sum(F.col("n") * F.col("times")).alias("held"))
    per_word = per_word.groupBy("word").agg(F.collect_list(F.struct("label", "held")).alias("counts"), F.sum("held").alias("total"))
    # As in the model itself, rows without a name teach nothing.
    named = F.col("name_text").isNotNull()
    labels = rows.where(named).groupBy(F.col("category").alias("label")).agg(
        F.sum("n").alias("docs"), F.sum(F.col("n") * F.col("length")).alias("size")
    )
    labels = labels.agg(F.collect_list(F.struct("label", "docs", "size")).alias("labels"))
    vocabulary = per_word.count()

    # What a word adds to a category's score over a word that category has never seen.
    own = F.when(F.col("cell.label") == F.col("row.category"), F.col("times")).otherwise(0)
    seen = skew_safe_join(words, per_word, "word", how="inner")
    alone = seen.where(F.col("total") == F.col("times")).groupBy("row").agg(F.count("*").alias("alone"))
    gains = (
        seen.select("row", "times", F.explode("counts").alias("cell"))
        .groupBy("row", F.col("cell.label").alias("label"))
        .agg(F.sum(F.col("times") * F.log((F.col("cell.held") - own) / smoothing + 1)).alias("gain"))
    )
    choices = rows.select("row", "length", F.inline(labels.scalar()))
    same = (F.col("row.name_text").isNotNull() & (F.col("label") == F.col("row.category"))).cast("int")
    docs, size = F.col("docs") - same, F.col("size") - same * F.col("length")
    kinds = vocabulary - F.coalesce("alone", F.lit(0))
    score = F.log(docs + smoothing) + F.coalesce("gain", F.lit(0.0)) - F.col("length") * F.log(size + smoothing * F.greatest(kinds, F.lit(1)))
    scored = choices.join(gains, ["row", "label"], "left").join(alone, "row", "left").where(docs > 0)
    # Sums in another order differ in their last digits; rounded they tie.
    best = F.min(F.struct(-F.round(score, 9), F.col("label")))
    answers = scored.groupBy("row").agg(best["label"].alias("predicted"))
    return rows.join(answers, "row", "left").select("name_text", "category", "n", "predicted")


def category_imputation_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the category model is right about products it has not learned
    from, per category, to decide when its predictions may fill gaps."""
    judged = leave_one_out(labelled_products(spark, data_dir).where("category IS NOT NULL"))
    right = F.when(F.col("category") == F.col("predicted"), F.col("n")).otherwise(0)
    tested = judged.groupBy("category").agg(F.sum("n").alias("tested"), F.sum(right).alias("correct"))
    predicted = judged.groupBy(F.col("predicted").alias("category")).agg(F.sum("n").alias("predicted"))
    return tested.join(predicted, "category", "left").select(
        "category", "tested", F.coalesce("predicted", F.lit(0)).alias("predicted"), "correct", (F.col("correct") / F.col("tested")).alias("accuracy")
    )
