"""Find words that differ by one letter and trace each rare spelling to its common form.

Words are indexed by grams of varying length. Short grams that occur often are
lengthened while the longer gram is still common, so no list of words under a
gram grows long and rare grams stay short. A word is cut into the longest grams
of that dictionary, leaving out those that lie within another.

One changed letter can only touch some of a word's grams. How many at most is
worked out for each word from the dictionary, its bound. Two words one letter
apart share all others, in the same order. So when each word
is listed only under its rarest grams, one more than its bound, such words
still meet in at least one list. Within a list only words that agree on all
text up to the gram's end, or on all text from its start, are compared letter by letter.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.storage import stored

WORD = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_LENGTH, MIN_COUNT = 6, 5
# A form must occur this many times as often as its variant.
TIMES = 5
# A gram enters the dictionary when at least one in this many gram places is
# its own, so the dictionary has at most this many entries for each length.
SHARE = 50_000
# Marks for a word's start and end, which are part of its first and last grams.
START, END = "\x02", "\x03"
# Whether a word b is one edit from a word a of the same size or one less. The time
# levenshtein takes grows with the square of a word's length, so for long ones the
# length of their common beginning is found bit by bit, and what follows is compared.
ONE_EDIT = """case when size < 256 then levenshtein(a, b, 1) = 1 else a != b and exists(
    array(aggregate(sequence(30, 0, -1), 0, (same, bit) -> if(same + shiftleft(1L, bit) <= a_size
        and left(a, int(same + shiftleft(1L, bit))) = left(b, int(same + shiftleft(1L, bit))),
        int(same + shiftleft(1L, bit)), same))),
    same -> substring(a, same + 1 + int(a_size = size)) = substring(b, same + 2)) end"""


def word_counts(docs: DataFrame, text_column: str = "text", pattern: str = WORD,
                min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """Words of whole texts with how often each occurs: word, n.

    Letters A-Z are lower-cased and no others. Words of fewer than `min_length`
    code points and those seen fewer than `min_count` times are left out.
    """
    runs = (docs.select(F.explode(F.regexp_extract_all(F.col(text_column), F.lit(pattern), F.lit(0))).alias("run"))
            .where(F.length("run") >= min_length).groupBy("run").agg(F.count(F.lit(1)).alias("n")))
    return (runs.groupBy(F.translate("run", UPPER, LOWER).alias("word")).agg(F.sum("n").alias("n"))
            .where(F.col("n") >= min_count))


class GramDictionary:
    """Common grams with their counts, and how words are cut into grams.

    `counts` holds grams of two letters up to `longest`. With a gram it must
    hold that gram's own beginnings, as any cut by a least count does.
    """

    def __init__(self, counts: dict[str, int], longest: int):
        self.counts, self.longest = counts, longest
        long = [gram for gram in counts if len(gram) > 2]
        self.beginnings = {gram[:size] for gram in long for size in range(2, len(gram))}
        self.endings = {gram[-size:] for gram in long for size in range(2, len(gram))}

    def cut(self, text: str) -> list[tuple[int, int]]:
        """Where the grams of a marked word begin and end."""
        found, reach = [], 0
        for start in range(len(text) - 1):
            end = start + 2
            while end < min(start + self.longest, len(text)) and text[start:end + 1] in self.counts:
                end += 1
            if end > reach:
                found.append((start, end))
                reach = end
        return found

    def bound(self, text: str, grams: list[tuple[int, int]]) -> int:
        """The most grams that one changed, missing or added letter can touch."""
        # Starts and ends both ascend, so the grams before or after a place are
        # the first or last few.
        starts, ends = zip(*grams)
        kept = len(grams)
        for left in range(1, len(text)):
            # Before the edit, a gram is safe when neither it nor an earlier one
            # could be lengthened across the edit.
            safe = left
            for start in range(max(0, left - self.longest + 1), left - 1):
                if text[start:left] in self.beginnings:
                    safe = start
                    break
            before = min(bisect_right(ends, left), bisect_left(starts, safe))
            # An added letter leaves all of text[left:] after it, another edit all but one.
            for right in (left, left + 1):
                if right == len(text):
                    continue
                # After the edit, a gram is safe when no gram from across the edit could cover it.
                covered = right
                for end in range(min(len(text), right + self.longest - 1), right + 1, -1):
                    if text[right:end] in self.endings:
                        covered = end
                        break
                after = len(grams) - max(bisect_left(starts, right), bisect_right(ends, covered))
                kept = min(kept, before + after)
        return len(grams) - kept

    def listed(self, word: str) -> list[tuple[int, int]]:
        """Where the rarest grams of a word are in its marked text, one more than its bound."""
        text = START + word + END
        grams = self.cut(text)
        rarest = sorted(grams, key=lambda at: (self.counts.get(text[slice(*at)], 0), text[slice(*at)], at))
        return rarest[:self.bound(text, grams) + 1]


def gram_dictionary(words: DataFrame, longest: int) -> GramDictionary:
    """The common grams of `words` (column word), counted in Spark."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = Counter()
            for word in batch["word"]:
                text = START + word + END
                for size in range(2, longest + 1):
                    found.update(text[at:at + size] for at in range(len(text) - size + 1))
            yield pd.DataFrame(found.items(), columns=["gram", "n"])

    counted = stored(words.select("word").mapInPandas(count, "gram string, n long")
                     .groupBy("gram").agg(F.sum("n").alias("n")), "grams")
    total = counted.where(F.length("gram") == 2).agg(F.sum("n")).first()[0] or 0
    common = counted.where(F.col("n") >= max(2, total / SHARE))
    return GramDictionary({row.gram: row.n for row in common.toLocalIterator()}, longest)


def near_words(words: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """All pairs of words one letter apart, each pair once: a, b.

    `words` has a column word without repeats, of `min_length` code points or
    more. Grams are at most half as long as the shortest word with its marks,
    so whatever the edit, each word keeps a gram.
    """
    longest = min(6, (min_length + 2) // 2)
    grams = words.sparkSession.sparkContext.broadcast(gram_dictionary(words, longest))

    def lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(word, start, end) for word in batch["word"] for start, end in grams.value.listed(word)]
            yield pd.DataFrame(rows, columns=["word", "start", "end"])

    # A stated number of partitions, as the planner would put short words into few.
    parts = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    listed = words.select("word").repartition(parts, "word").mapInPandas(lists, "word string, start int, end int")
    # An edit lies on one side of an untouched gram, so on its other side the words are
    # equal up to their end. Each list is split by that text. Places count the mark.
    index = stored(listed.select("word", F.length("word").alias("size"), F.explode(F.array(
        F.expr("xxhash64('before', left(word, end - 1))"),
        F.expr("xxhash64('after', substring(word, start))"))).alias("list")), "gram-lists")
    # Looked up by the shorter word, or either of equal length.
    sought = index.select(F.col("word").alias("a"), F.col("size").alias("a_size"), "list",
                          F.explode(F.array("size", F.col("size") + 1)).alias("size"))
    met = sought.join(index.withColumnRenamed("word", "b"), ["list", "size"])
    return (met.where("a_size < size or a < b").where(ONE_EDIT)
            .select("a", "b").distinct())


def followed(forms: DataFrame) -> DataFrame:
    """The last word reached from each word over `forms` (word, form): word, root.

    Chains must end, as they do when a form is more frequent than its word.
    Each round doubles the steps taken.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(further, "root", "left")
                       .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
                       "roots")
        roots = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(words: DataFrame, min_length: int = MIN_LENGTH, times: int = TIMES) -> DataFrame:
    """One row per word: word, n, n_near, form, form_n, root.

    `words` has the columns word and n, one row per word; other columns are
    ignored, and so are words that are null or shorter than `min_length` code
    points. n_near counts the words one inserted, deleted or replaced code point
    away. form is the most frequent of them (of equal ones the first in
    code-point order) if it occurs at least `times` as often, else null, and
    root the last word reached over forms, the word itself without one. An
    empty table gives an empty result. `times` must be above 1.
    """
    words = stored(words.where(F.length("word") >= min_length).select("word", "n"), "words")
    pairs = stored(near_words(words, min_length), "near-words")
    both = pairs.union(pairs.select("b", "a")).toDF("word", "other")
    near = (both.join(words.toDF("other", "other_n"), "other").groupBy("word")
            .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("top"))
            .select("word", "n_near", F.col("top.other").alias("top"), (-F.col("top.less")).alias("top_n")))
    formed = F.col("top_n") >= times * F.col("n")
    found = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(formed, F.col("top")).alias("form"), F.when(formed, F.col("top_n")).alias("form_n")), "forms")
    return (found.join(followed(found.where("form is not null")), "word", "left")
            .withColumn("root", F.coalesce("root", "word")))
