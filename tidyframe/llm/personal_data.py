"""Finding personal identifiers by form, and learning where others stand.

Patterns with checks find e-mail addresses, IP addresses, card and phone
numbers.  These are the seeds.  Words with a digit or an @ are looked at
together with the word before or after them and their shape; a context whose
words are mostly seeds is trusted, a word in trusted contexts becomes a seed
in turn, and so on for a few rounds.  Words that end up trusted are reported
too where they match no pattern.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyframe.llm.storage import blocks_of, read_corpus, saved, spans_of

ROUNDS = 3
#: A context needs this many different words, and this trust, to teach.
MIN_WORDS = 4
TRUSTED = 0.8

# Possessive quantifiers find the same matches without backtracking; an e-mail
# address can only begin where its run of characters does, or after a match.
_LOCAL = "[A-Za-z0-9._%+-]"
FORMS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_DIGITS = "translate(x.value, ' ().+-', '')"
CHECKS = {
    "email": "true",
    "ip": "forall(split(x.value, '[.]'), p -> coalesce(try_cast(p AS bigint) <= 255, false))",
    # Luhn: from the right, every second digit counts double, less 9 from 10 on.
    "card": f"""length({_DIGITS}) BETWEEN 14 AND 19 AND aggregate(
        transform(split(reverse({_DIGITS}), ''), (c, i) -> coalesce(try_cast(c AS int), 0) * (1 + i % 2)),
        0, (sum, d) -> sum + d - IF(d > 9, 9, 0)) % 10 = 0""",
    "phone": f"length({_DIGITS}) BETWEEN 10 AND 15",
}
#: A cheap sign that a text may hold a form at all.
SIGNS = {"email": "contains(text, '@')", "ip": "text RLIKE '[0-9][.][0-9]'", "card": "text RLIKE '[0-9][ -]?[0-9]'", "phone": "contains(text, '+')"}
#: Words with a digit or an @.
_WORD = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+"
_SPAN = "array<struct<start: int, kind: int, end: int>>"


def _base() -> dict[str, F.Column]:
    """Checked matches of each form."""
    return {
        kind: F.expr(
            f"""IF({SIGNS[kind]}, transform(filter({spans_of(form)}, x -> {CHECKS[kind]}),
                x -> struct(x.start AS start, {i} AS kind, x.end AS end)), cast(array() AS {_SPAN}))"""
        )
        for i, (kind, form) in enumerate(FORMS.items())
    }


def learn_identifiers(words: DataFrame) -> DataFrame:
    """Words ``(value, kind)`` that are trusted where no form matches them.

    ``words`` holds ``(value, before, kind)`` for every word looked at;
    ``kind`` is null unless a form matched.  A context is a word's shape,
    alone and after a given word.  However often a word stands in a context,
    it counts once.  A word that matches a form in one place is trusted in
    others only by the contexts it has there, so a piece of a phone number is
    not taken for one.
    """
    shape = F.regexp_replace(F.regexp_replace(F.regexp_replace("value", "[0-9]", "9"), "[a-z]+", "a"), "[A-Z]+", "A")
    contexts = F.array(shape, F.concat("before", F.lit(" "), shape))
    each = words.select("value", F.explode(contexts).alias("context"), F.col("kind").isNull().alias("loose"))
    edges = saved(each.groupBy("value", "context").agg(F.max("loose").alias("loose")))
    seeds = words.where("kind is not null").groupBy("value").agg(F.min("kind").alias("kind"), F.lit(1.0).alias("trust"))
    size = edges.groupBy("context").agg(F.count("*").alias("size")).where(F.col("size") >= MIN_WORDS)
    known = saved(seeds)
    for _ in range(ROUNDS):
        taught = (
            edges.join(known, "value")
            .groupBy("context", "kind")
            .agg(F.sum("trust").alias("trust"))
            .join(size, "context")
            .select("context", "kind", (F.col("trust") / (F.col("size") + 1)).alias("trust"))
            .where(F.col("trust") >= TRUSTED / 2)
        )
        # Independent contexts add up: a word is untrusted only if all of them err.
        doubt = F.exp(F.sum(F.log1p(-F.least("trust", F.lit(0.999)))))
        learned = edges.where("loose").join(taught, "context").groupBy("value", "kind").agg((1 - doubt).alias("trust"))
        best = saved(learned.groupBy("value").agg(F.max(F.struct("trust", "kind")).alias("best")).select("value", "best.kind", "best.trust"))
        known = seeds.union(best.join(seeds, "value", "left_anti").select("value", "kind", "trust"))
    return best.where(F.col("trust") >= TRUSTED).select("value", "kind")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal identifiers of every row of ``docs``.

    Returns ``(id_col, n_email, n_ip, n_card, n_phone, base, spans)``: how many
    matches of each form, and the matches and all identifiers as arrays of
    ``(start, kind, end)`` in characters, end exclusive, in that order; kinds
    are numbered as in FORMS.  A null or empty text has none.  Repeated rows
    and null ids stay; other columns are ignored.
    """
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")
    )
    spaced = "translate({}, '\\n\\t\\r', '   ')"
    words = F.expr(
        f"""IF(text RLIKE '[0-9@]', transform({spans_of(_WORD)}, x -> struct(x.start AS start, x.end AS end, x.value AS value,
            lower(substring_index(trim({spaced.format("right(x.gap, 40)")}), ' ', -1)) AS before)),
            cast(array() AS array<struct<start: int, end: int, value: string, before: string>>))"""
    )
    base = _base()
    found = saved(
        rows.select("row", "id", *[c.alias(k) for k, c in base.items()], words.alias("words"))
        .withColumn("base", F.array_sort(F.concat(*base)))
    )
    lead = F.length(F.regexp_extract("word.value", "^[^A-Za-z0-9]*", 0))
    value = F.regexp_replace("word.value", "^[^A-Za-z0-9]+|[^A-Za-z0-9]+$", "")
    # Each block of words looks only at the matches it reaches, however many the text has.
    blocks = found.select("row", "base", F.explode(F.expr(blocks_of("words"))).alias("block")).where("size(block) > 0")
    near = F.expr("filter(base, b -> b.start < element_at(block, -1).end AND b.end > block[0].start)")
    each = blocks.select("row", near.alias("base"), F.explode("block").alias("word")).select(
        "row",
        (F.col("word.start") + lead).alias("start"),
        value.alias("value"),
        F.col("word.before").alias("before"),
        F.expr("get(filter(base, b -> b.start < word.end AND b.end > word.start), 0).kind").alias("kind"),
    )
    learned = learn_identifiers(each.select("value", "before", "kind"))
    more = (
        each.where("kind is null")
        .drop("kind")
        .join(learned, "value")
        .groupBy("row")
        .agg(F.collect_list(F.struct("start", "kind", (F.col("start") + F.length("value")).alias("end"))).alias("more"))
    )
    return found.join(more, "row", "left").select(
        F.col("id").alias(id_col),
        *[F.size(kind).cast("bigint").alias(f"n_{kind}") for kind in FORMS],
        "base",
        F.expr(f"array_sort(concat(base, coalesce(more, cast(array() AS {_SPAN}))))").alias("spans"),
    )


def _written(spans: str) -> str:
    names = ", ".join(f"'{kind}'" for kind in FORMS)
    return f"array_join(transform({spans}, s -> concat_ws(':', get(array({names}), s.kind), s.start, s.end)), ',')"


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal identifiers in every document, written as ``kind:start:end``."""
    found = find_personal_data(read_corpus(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        *[f"n_{kind}" for kind in FORMS],
        F.sha2(F.expr(_written("base")), 256).alias("base_sha256"),
        F.expr(_written("spans")).alias("spans"),
    )
