"""Finding personal data, and the words that give it away.

Patterns find e-mail and IP addresses, payment cards and phone numbers: the
protected entities.  Words of the same document can reveal an entity even when it
is removed itself, so the whole corpus is asked how much each of them tells: a
word's pointwise mutual information with the entity, as a part of the information
that the entity itself carries.  Words above the disclosure threshold are sanitised
wherever they stand, also in documents without the entity.  All work is done by
Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelframe.llm.common import read_corpus
from panelframe.operators.dimensions import bounded_broadcast

DISCLOSURE = 0.8
"""Part of an entity's information that a word may tell at most."""

MIN_TOGETHER = 3
"""Documents in which a word and an entity meet before the corpus counts as evidence."""

BROADCAST_WORDS = 1_000_000
"""Most revealing words that every executor holds at once; more are joined by a shuffle."""

KINDS = ("email", "ip", "card", "phone")

# A run of characters is tried from its start only, and no part of it is given
# back, so that long runs take linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# Cheap tests that a text must pass before its pattern is tried.
_HINTS = {
    "email": "contains(text, '@')",
    "ip": r"text RLIKE r'[0-9]\.[0-9]'",
    "card": r"text RLIKE r'[0-9](?:[\x20-]?[0-9]){11}'",
    "phone": "contains(text, '+')",
}

_DIGITS = "regexp_replace(x.value, '[^0-9]', '')"
_LUHN = f"""aggregate(transform(split(reverse({_DIGITS}), ''), (d, i) -> CAST(d AS int) * (1 + i % 2)), 0,
    (s, d) -> s + IF(d > 9, d - 9, d)) % 10 = 0"""
_VALID = {
    "email": "true",
    "ip": r"forall(split(x.value, r'\.'), p -> length(ltrim('0', p)) < 3 "
          r"OR (length(ltrim('0', p)) = 3 AND ltrim('0', p) <= '255'))",
    "card": f"length({_DIGITS}) BETWEEN 12 AND 19 AND {_LUHN}",
    "phone": f"length({_DIGITS}) BETWEEN 9 AND 15",
}

_LETTER = r"\p{L}\p{M}\p{N}"
"""What words consist of: letters with their marks, and digits."""

_SPANS = "array<struct<start: int, kind: int, end: int, value: string>>"


def _matches(text: str, pattern: str, kind: int) -> str:
    """SQL for the matches of a pattern (SQL, too) in order, with their code-point
    positions: the text between the matches tells where each begins."""
    return f"""aggregate(
        zip_with(split({text}, {pattern}, -1), regexp_extract_all({text}, {pattern}, 0),
                 (gap, value) -> named_struct('gap', length(gap), 'value', value)),
        named_struct('at', 0, 'spans', CAST(array() AS {_SPANS})),
        (s, x) -> IF(x.value IS NULL, s, named_struct(
            'at', s.at + x.gap + length(x.value),
            'spans', array_append(s.spans, named_struct('start', s.at + x.gap, 'kind', {kind},
                                                        'end', s.at + x.gap + length(x.value), 'value', x.value)))),
        s -> s.spans)"""


def pattern_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with ``entities``: the spans found by pattern, by start, then kind."""
    empty = f"CAST(array() AS {_SPANS})"
    found = [f"IF({_HINTS[kind]}, filter({_matches('text', f"r'{PATTERNS[kind]}'", i)}, x -> {_VALID[kind]}), {empty})"
             for i, kind in enumerate(KINDS)]
    return docs.withColumn("entities", F.expr(f"array_sort(concat({', '.join(found)}))"))


# The text with spaces in place of its entities, so that all else keeps its position.
_OUTSIDE = """aggregate(entities, named_struct('at', 0, 'out', ''),
    (s, x) -> IF(x.end <= s.at, s, named_struct('at', x.end, 'out', concat(
        s.out, substring(text, s.at + 1, x.start - s.at), repeat(' ', x.end - greatest(x.start, s.at))))),
    s -> concat(s.out, substring(text, s.at + 1)))"""

_WORDS = rf"filter(array_distinct(split({_OUTSIDE}, r'[^{_LETTER}]++')), x -> x != '')"
_TERMS = f"array_distinct(transform({_WORDS}, x -> lower(x)))"


def revealing_terms(marked: DataFrame, found: DataFrame) -> DataFrame:
    """``term``: the words, in lower case, that tell too much of an entity.

    ``marked`` has ``doc_id``, ``text`` and ``entities`` of all documents, ``found``
    those of the documents with any entity.  Words and entities meet anywhere in a
    document; words inside an entity do not count.
    """
    held = found.select("doc_id", F.explode(F.expr("transform(entities, x -> x.value)")).alias("entity")).distinct()
    # An entity of fewer documents meets no word often enough.
    entities = held.groupBy("entity").agg(F.count(F.lit(1)).alias("n_entity")).filter(F.col("n_entity") >= MIN_TOGETHER)
    known = held.join(entities, "entity").withColumnRenamed("doc_id", "known_doc")
    words = found.select("doc_id", F.expr(_TERMS).alias("terms"))
    together = (words.join(known, F.col("doc_id").eqNullSafe(F.col("known_doc")))
                .select("doc_id", "entity", "n_entity", F.explode("terms").alias("term")))
    if not found.groupBy("doc_id").count().filter("count > 1").isEmpty():
        together = together.distinct()  # rows that share an id are one document
    together = (together.groupBy("entity", "n_entity", "term").agg(F.count(F.lit(1)).alias("n_both"))
                .filter(F.col("n_both") >= MIN_TOGETHER))
    terms = marked.select(F.explode(F.expr(_TERMS)).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n_term"))
    total = marked.count()
    information = F.log2(F.lit(float(total)) / F.col("n_entity"))
    mutual = F.log2(F.col("n_both") * F.lit(float(total)) / (F.col("n_term") * F.col("n_entity")))
    return (together.join(terms, "term").filter((information > 0) & (mutual >= DISCLOSURE * information))
            .select("term").distinct())


def personal_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, ``entities`` and ``spans`` of every document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Null counts as
    empty.  ``spans`` adds every occurrence of a revealing word outside the entities,
    by start.
    """
    marked = pattern_spans(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    terms = revealing_terms(marked, marked.filter("size(entities) > 0").checkpoint()).checkpoint()
    words = (marked.select(F.col("doc_id").alias("word_doc"), F.explode(F.expr(_WORDS)).alias("word"))
             .join(bounded_broadcast(terms, BROADCAST_WORDS), F.lower("word") == F.col("term"))
             .groupBy("word_doc").agg(F.collect_set("word").alias("words")))
    # Words hold no character that a pattern could take for more than itself.
    pattern = f"concat(r'(?<![{_LETTER}])(?:', array_join(words, '|'), r')(?![{_LETTER}])')"
    both = marked.join(words, F.col("doc_id").eqNullSafe(F.col("word_doc")), "left").withColumn("outside", F.expr(
        f"IF(words IS NULL, '', {_OUTSIDE})"))
    spans = f"IF(words IS NULL, entities, array_sort(concat(entities, {_matches('outside', pattern, len(KINDS))})))"
    return both.select("doc_id", "text", "entities", F.expr(spans).alias("spans"))


def sanitised(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with each entity generalised to its kind, such as
    ``<email>``, and each revealing word removed."""
    labels = "array({})".format(", ".join([*[f"'<{kind}>'" for kind in KINDS], "''"]))
    text = f"""aggregate(spans, named_struct('at', 0, 'out', ''),
        (s, x) -> IF(x.start < s.at, named_struct('at', greatest(s.at, x.end), 'out', s.out), named_struct(
            'at', x.end, 'out', concat(s.out, substring(text, s.at + 1, x.start - s.at), element_at({labels}, x.kind + 1)))),
        s -> concat(s.out, substring(text, s.at + 1)))"""
    return personal_spans(docs).select("doc_id", F.expr(text).alias("text"))


def private_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data of every document, as counts and spans."""
    found = personal_spans(read_corpus(spark, data_dir, "documents", "doc_id", "text"))
    names = "array({})".format(", ".join(f"'{name}'" for name in (*KINDS, "term")))
    listed = "array_join(transform({}, x -> concat_ws(':', element_at(" + names + ", x.kind + 1), x.start, x.end)), ',')"
    counts = [F.expr(f"CAST(size(filter(entities, x -> x.kind = {i})) AS bigint)").alias(f"n_{kind}")
              for i, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(F.expr(listed.format("entities")), 256).alias("base_sha256"),
                        F.expr(listed.format("spans")).alias("spans"))
