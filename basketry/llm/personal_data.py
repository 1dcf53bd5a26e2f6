"""Find personal data in texts, and the words that give its owner away.

Addresses and numbers are found by patterns. A word beside one of them may
identify its owner just as well, a name next to an e-mail address for instance.
How much a word tells is estimated from the whole corpus: of all places where
the word stands, the share next to one and the same value is the chance of
guessing that value from the word. Words with a high chance are removed wherever
they stand, those with a fair chance are cut to their first letter.

All steps are built-in Spark expressions. Texts are cut at the matches of a
pattern, so the places of all matches follow from the lengths of the pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.llm.storage import sized, stored

# Possessive quantifiers and the look at the character before keep the time linear:
# a run of characters is tried once, from its start or from the end of the last match.
_LOCAL, _LABEL = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]++"
PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@{_LABEL}(?:\.{_LABEL})++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
BYTE_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# Whether a match counts, as an expression of its text.
HOLDS = {
    "email": "true",
    "ip": rf"value rlike r'^{BYTE_PART}(?:\.{BYTE_PART}){{3}}$'",
    "card": "length(translate(value, ' -', '')) between 13 and 19 and luhn_check(translate(value, ' -', ''))",
    "phone": "length(translate(value, '+ ().-', '')) between 9 and 15",
    "removed": "true", "general": "true",
}
KINDS = list(HOLDS)
WORD = r"\p{L}{3,}+"
# Words taken as near on each side of a value, within this many characters.
NEAR_WORDS, NEAR_CHARACTERS = 4, 120
# Different surroundings in which word and value must have been seen together.
SURROUNDINGS = 3
# Chance of guessing the value from the word, from which it is cut or removed.
GENERAL, REMOVED = 0.5, 0.8


def _pieces(text: str, kind: str, pattern: str) -> str:
    """SQL for the matches in `text`: kind, value, gap (the text before it) and next
    (the text after it), up to the neighbouring matches. Null without a match."""
    return f"""if({text} rlike {pattern}, transform(
        arrays_zip(split({text}, {pattern}, -1), regexp_extract_all({text}, {pattern}, 0),
                   slice(split({text}, {pattern}, -1), 2, 1000000000)),
        piece -> named_struct('kind', '{kind}', 'value', piece.`1`, 'gap', piece.`0`, 'next', piece.`2`)), null)"""


def _found(text: str, kind: str, pattern: str) -> str:
    """The same without the text after the last match, and empty without a match."""
    return f"coalesce(filter({_pieces(text, kind, pattern)}, p -> p.value is not null), array())"


def _quoted(pattern: str) -> str:
    return "r'" + pattern + "'"


def disclosing_words(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Words that give a personal value away: word, chance.

    chance is the share of the word's places in the corpus that lie next to its
    most frequent value. Only words seen beside that value in several different
    surroundings count, so copies of one text prove nothing.
    """
    found = (docs.select(F.col(text_column).alias("text"))
             .select(F.explode(F.expr(f"concat({', '.join(_found('text', k, _quoted(p)) for k, p in PATTERNS.items())})"))
                     .alias("piece")).select("piece.*")
             .where("case kind " + " ".join(f"when '{k}' then {HOLDS[k]}" for k in PATTERNS) + " end"))
    pairs = found.selectExpr("kind", "lower(value) as value", f"""concat(
        slice(reverse(regexp_extract_all(lower(right(gap, {NEAR_CHARACTERS})), r'{WORD}', 0)), 1, {NEAR_WORDS}),
        slice(regexp_extract_all(lower(left(next, {NEAR_CHARACTERS})), r'{WORD}', 0), 1, {NEAR_WORDS})) as words""")
    together = stored(
        pairs.select("kind", "value", F.xxhash64("words").alias("around"), F.explode(F.array_distinct("words")).alias("word"))
        .groupBy("word", "kind", "value", "around").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("word", "kind", "value").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("surroundings"))
        .where(F.col("surroundings") >= SURROUNDINGS).groupBy("word").agg(F.max("n").alias("beside")), "beside-values")
    places = _words(docs, text_column).join(sized(together), "word").groupBy("word").agg(
        F.count(F.lit(1)).alias("n"), F.first("beside").alias("beside"))
    return places.select("word", F.least(F.lit(1.0), F.col("beside") / F.col("n")).alias("chance")).where(
        F.col("chance") >= GENERAL)


def _words(docs: DataFrame, text_column: str, *columns: Column) -> DataFrame:
    return docs.select(*columns, F.explode(F.regexp_extract_all(
        F.lower(text_column), F.lit(WORD), F.lit(0))).alias("word"))


def _with_patterns(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Columns id, text, removed and general, the last two patterns of the disclosing
    words in the text or null."""
    words = stored(disclosing_words(docs, text_column), "disclosing-words")
    key = F.xxhash64(text_column).alias("key")
    held = _words(docs, text_column, key).join(sized(words), "word").groupBy("key").agg(
        F.collect_set(F.when(F.col("chance") >= REMOVED, F.col("word"))).alias("removed"),
        F.collect_set(F.when(F.col("chance") < REMOVED, F.col("word"))).alias("general"))
    held = held.select("key", *[
        F.when(F.size(name) > 0, F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join(name, "|"), F.lit(r")(?!\p{L})")))
        .alias(name) for name in ("removed", "general")])
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"), key)
    return texts.join(sized(stored(held, "texts-with-words")), "key", "left").drop("key")


def personal_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Where personal data stands: the id column and spans (kind, start, end).

    One row per row of `docs`, repeated rows and rows without an id included.
    Kinds are email, ip (IPv4 address), card (payment card number), phone,
    removed and general (words that give a value away); places are code points,
    the end exclusive. Spans are in that order of kinds, then by place, and those
    of different kinds may overlap. Null and empty texts have none. Other
    columns are ignored.
    """
    patterns = {kind: _quoted(p) for kind, p in PATTERNS.items()} | {"removed": "removed", "general": "general"}
    found = ", ".join(
        f"transform({_found('text', kind, pattern)}, p -> named_struct("
        f"'order', {i}, 'value', p.value, 'before', length(p.gap), 'size', length(p.value)))"
        for i, (kind, pattern) in enumerate(patterns.items()))
    rows = (_with_patterns(docs, id_column, text_column).withColumn("row", F.monotonically_increasing_id())
            .select("row", "id", F.posexplode_outer(F.expr(f"concat({found})")).alias("place", "m")).select("*", "m.*"))
    so_far = Window.partitionBy("row", "order").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("end", F.sum(F.col("before") + F.col("size")).over(so_far))
    holds = "case order " + " ".join(f"when {i} then {HOLDS[k]}" for i, k in enumerate(KINDS)) + " else false end"
    span = F.struct("order", (F.col("end") - F.col("size")).alias("start"), "end")
    names = "array(" + ", ".join(f"'{k}'" for k in KINDS) + ")"
    return (rows.groupBy("row").agg(F.first("id").alias(id_column),
                                    F.array_sort(F.collect_list(F.when(F.expr(holds), span))).alias("found"))
            .select(id_column, F.expr(f"transform(found, s -> named_struct('kind', {names}[s.order], 'start', s.start,"
                                      " 'end', s.end))").alias("spans")))


def sanitised_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id column and text without personal data, one row per row of `docs`.

    Values become [email], [ip], [card] or [phone]. Words that give a value away
    become [removed], or their first letter and a full stop. A null text
    becomes empty.
    """
    texts = _with_patterns(docs, id_column, text_column)
    for kind in KINDS:
        pattern = _quoted(PATTERNS[kind]) if kind in PATTERNS else kind
        mask = "concat(left(p.value, 1), '.')" if kind == "general" else f"'[{kind}]'"
        holds = HOLDS[kind].replace("value", "p.value")
        texts = texts.withColumn("text", F.expr(f"""coalesce(array_join(transform({_pieces('text', kind, pattern)},
            p -> concat(p.gap, case when p.value is null then '' when {holds} then {mask} else p.value end)), ''), text)"""))
    return texts.select(F.col("id").alias(id_column), F.col("text").alias(text_column))


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by kind, all spans, and a digest of those
    found by patterns."""
    spans = personal_spans(spark.read.parquet(f"{folder}/documents.parquet"))
    joined = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    by_pattern = "filter(spans, s -> s.kind not in ('removed', 'general'))"
    return spans.select("doc_id", *[F.expr(f"bigint(size(filter(spans, s -> s.kind = '{k}')))").alias(f"n_{k}")
                                    for k in PATTERNS],
                        F.sha2(F.expr(joined.format(by_pattern)), 256).alias("base_sha256"),
                        F.expr(joined.format("spans")).alias("spans"))
