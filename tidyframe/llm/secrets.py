"""Finding secrets in texts, with a random forest against false alarms.

Long runs of token characters are candidates, and so is any value given to a
name like ``password``, however short.  Most are no secrets but words, paths
or identifiers.  A random forest tells them apart by length, by how often the
kind of character changes, by how much of the candidate the corpus's own
frequent words cover, by signs of a path, and by the words on both sides.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyframe.llm.storage import read_corpus, saved, spans_of

#: Runs of this many token characters or more are candidates wherever they stand.
RUN_LENGTH = 16
#: At most this many labelled findings of each kind train the forest.
SAMPLE = 10_000
#: So many of the corpus's most frequent words make the dictionary.
DICTIONARY = 500
TREES = 20
SEED = 17

#: Names that announce a credential.
_NAME = "(?i:token|secret|passw|passphrase|credential|api.?key|access.?key|private.?key|auth(?!or)|bearer)"
_GIVEN = rf"""{_NAME}[A-Za-z_-]{{0,20}}+["']?\s{{0,3}}[=:]\s{{0,3}}"""
_TOKEN = "[A-Za-z0-9+/_-]"
_RUN = rf"""(?<!{_TOKEN})(?!{_TOKEN}*{_GIVEN}){_TOKEN}{{{RUN_LENGTH},}}+={{0,2}}"""
_CANDIDATE = rf"""{_GIVEN}(?:"[^"\n]+"|'[^'\n]+'|[^\s"',;]+)|{_RUN}"""
_LETTERS = r"(?<!\p{L})\p{L}{4,}+"
#: What the forest judges by.  What labels are made from is not among it.
FEATURES = ["size", "changes", "capitals", "covered", "slashes", "sampled", "quoted", "prose_before", "prose_after"]


def frequent_words(docs: DataFrame, text_col: str = "text") -> list[str]:
    """The DICTIONARY most frequent words of four letters or more, in lower case."""
    words = docs.select(F.explode(F.regexp_extract_all(text_col, F.lit(_LETTERS), F.lit(0))).alias("word")).groupBy("word").count()
    top = words.groupBy(F.lower("word").alias("word")).agg(F.sum("count").alias("n")).orderBy(F.desc("n"), "word").limit(DICTIONARY)
    return [r.word for r in top.collect()]


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source") -> DataFrame:
    """``(row, id, start, end, value, given, digits)`` and FEATURES of every
    candidate; ``given`` tells whether it is the value of an announcing name."""
    # A longer word goes first, so that it is not covered by a part of it alone.
    known = "|".join(sorted(frequent_words(docs, text_col), key=lambda w: (-len(w), w))) or "(?!)"
    # What follows a match is the gap before the next; the last one looks at the text.
    around = F.expr(
        f"""flatten(transform(array({spans_of(_CANDIDATE, f'`{text_col}`')}), all -> transform(all, (x, i) -> struct(
            x.start, x.value, right(x.gap, 40) AS gap,
            left(coalesce(get(all, i + 1).gap, substring(`{text_col}`, x.end + 1, 40)), 40) AS after))))"""
    )
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).alias("id"),
        F.lower(F.coalesce(F.col(path_col).cast("string"), F.lit(""))).alias("path"),
        F.explode(around).alias("x"),
    )
    name = F.regexp_extract("x.value", f"^{_GIVEN}[\"']?", 0)
    value = F.expr("substring(x.value, length(name) + 1)")
    found = rows.withColumn("name", name).select(
        "row",
        "id",
        "path",
        (F.col("x.start") + F.length("name")).alias("start"),
        F.when(F.col("name").rlike("[\"']$"), F.regexp_replace(value, "[\"']$", "")).otherwise(value).alias("value"),
        F.concat("x.gap", "name").alias("before"),
        F.col("x.after").alias("after"),
        (F.length("name") > 0).alias("given"),
    )
    size = F.length("value")
    # Letters to a, capitals to A, digits to 9, so that a change of kind is a change of character.
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace("value", "[a-z]", "a"), "[A-Z]", "A"), "[0-9]", "9")
    runs = F.length(F.regexp_replace(kinds, r"(.)\1+", "$1"))

    def share(pattern: str) -> Column:
        return F.regexp_count("value", F.lit(pattern)) / size

    def is_known(side: str, pattern: str) -> Column:
        return F.lower(F.regexp_extract(side, pattern, 1)).rlike(f"^(?:{known})$").cast("double")

    return found.where(size > 0).select(
        "row",
        "id",
        "start",
        (F.col("start") + size).alias("end"),
        "value",
        "given",
        share("[0-9]").alias("digits"),
        size.cast("double").alias("size"),
        ((runs - 1) / size).alias("changes"),
        share("[A-Z]").alias("capitals"),
        (1 - F.length(F.regexp_replace(F.lower("value"), known, "")) / size).alias("covered"),
        share("/").alias("slashes"),
        F.col("path").rlike("test|example|sample|doc").cast("double").alias("sampled"),
        F.col("before").rlike("[\"'`]$").cast("double").alias("quoted"),
        is_known("before", r"(\p{L}+)\P{L}*$").alias("prose_before"),
        is_known("after", r"^\P{L}*(\p{L}+)").alias("prose_after"),
    )


def label_findings(candidates: DataFrame) -> DataFrame:
    """Labels (1 secret, 0 not) for the candidates that their surroundings settle.

    The value of a credential's name is a secret if it has a digit; without a
    digit, a value that no such name announces is a word.
    """
    label = F.when(F.col("given") & (F.col("digits") > 0), 1.0).when(~F.col("given") & (F.col("digits") == 0), 0.0)
    return candidates.withColumn("label", label).where("label is not null")


def train_forest(findings: DataFrame) -> RandomForestClassificationModel | None:
    """A forest from labelled findings, at most SAMPLE of each label, chosen by
    a hash of their value; None unless both labels occur."""
    order = [F.xxhash64("value"), "value", "start"]
    chosen = [findings.where(F.col("label") == label).orderBy(*order).limit(SAMPLE) for label in (0.0, 1.0)]
    if any(part.isEmpty() for part in chosen):
        return None
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(chosen[0].union(chosen[1]))
    return RandomForestClassifier(numTrees=TREES, maxDepth=6, seed=SEED).fit(rows.select("features", "label"))


def find_secrets(
    docs: DataFrame,
    findings: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    path_col: str = "source",
) -> DataFrame:
    """Every candidate in ``docs``, with the forest's verdict.

    Returns ``(id_col, start, end, fingerprint, probability, is_secret)``;
    positions count characters, end exclusive, and ``fingerprint`` is the
    value's SHA-256, so that results hold no secrets.  ``findings`` are
    labelled candidates (the columns of find_candidates and ``label``);
    without them, :func:`label_findings` labels the corpus's own.

    Null and empty texts have no candidates.  Repeated rows and null ids are
    reported like others.  With findings of one label only, nothing can be
    learned, and every candidate stays a finding with a null probability.
    """
    candidates = saved(find_candidates(docs, id_col, text_col, path_col))
    forest = train_forest(findings if findings is not None else label_findings(candidates))
    if forest is None:
        judged = candidates.withColumn("probability", F.lit(None).cast("double"))
    else:
        rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(candidates)
        judged = forest.transform(rows).withColumn("probability", vector_to_array("probability")[1])
    return judged.select(
        F.col("id").alias(id_col),
        "start",
        "end",
        F.sha2("value", 256).alias("fingerprint"),
        "probability",
        F.coalesce(F.col("probability") >= 0.5, F.lit(True)).alias("is_secret"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets and false alarms among the documents' candidates."""
    return find_secrets(read_corpus(spark, data_dir, "documents"))
