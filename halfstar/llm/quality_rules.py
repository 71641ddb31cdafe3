"""Quality rules: reject documents whose make-up is far from their language's.

Two fixed rules come first: too few words, and too many words inside repeated
eight-word windows. What passes is judged by distribution: how its characters
spread over classes (symbols, digits, capitals, all others) and its
words over the most common words of the known languages. Both histograms are
compared with the mean histograms of each language by Jensen-Shannon distance,
and the nearest language counts, so a wrong or missing language code does no
harm. Short texts have noisy histograms; below ``MIN_JUDGED_WORDS`` words only
the fixed rules apply.

Everything is a column expression over one row: nothing is shuffled but the
language references, a few hundred numbers.

A null text counts as empty: no words, rejected by the first rule. Repeated
rows are judged alike, an empty table gives an empty result, and with no known
language in the corpus the distribution is not judged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.tables import with_language
from halfstar.session import cut_lineage

# The characters that separate words, and the symbols that are counted.
SPACES = "\x20\x09\x0a\x0b\x0c\x0d"
SYMBOLS = "[#*$%&|<>]+"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# The most common words of each language, the bins of the word histogram.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del"],
}
BINS = sorted({w for words in COMMON_WORDS.values() for w in words})

MIN_JUDGED_WORDS = 60
MAX_CLASS_DISTANCE = 0.3
MAX_WORD_DISTANCE = 0.32


def _length_without(text: Column, pattern: str) -> Column:
    return F.length(F.regexp_replace(text, pattern, ""))


def _words(text: Column) -> Column:
    bare = F.btrim(text, F.lit(SPACES))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, "[\\x20\\x09-\\x0D]+"))


def _class_counts(glued: Column) -> Column:
    """How many of the words' characters are symbols, digits, capitals, and any other."""
    size = F.length(glued)
    found = [size - _length_without(glued, p) for p in (SYMBOLS, "[0-9]+", "[A-ZÀ-ÖØ-Þ]+")]
    return F.array(*found, size - sum(found[1:], found[0]))


def _common_counts(common: Column, n_words: Column) -> Column:
    """How often each common word occurs, and all other words.

    ``common`` holds the text's common words with two spaces between them, so
    taking out ' word ' shortens it by a known length for each occurrence.
    """
    found = [((F.length(common) - F.length(F.replace(common, F.lit(f" {w} "), F.lit("")))) / (len(w) + 2)).cast("int")
             for w in BINS]
    return F.array(*found, n_words.cast("int") - sum(found[1:], found[0]))


def _doubled(hashes: str, width: int) -> Column:
    """Hashes of ``2 * width`` words from hashes of ``width``; the last entries cover what is left of the text."""
    return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(F.col(hashes), i + width)))


def _windows() -> Column:
    """Hashes of all eight-word windows, or null where not even four words occur twice."""
    return F.when(F.size(F.array_distinct("fours")) < F.size("fours"), F.slice(
        _doubled("fours", 4), 1, F.greatest(F.size("fours") - (WINDOW - 1), F.lit(0))))


def _repeated_words(windows: Column) -> Column:
    """Words inside windows that occur twice or more in the text.

    Only a text with a repeat sorts its windows. A repeated window adds the
    words up to the next repeated window's start, eight at most.
    """
    def starts(placed: Column) -> Column:
        size = F.size(placed)
        same = lambda i, j: F.coalesce(F.get(placed, i)["h"] == F.get(placed, j)["h"], F.lit(False))
        repeated = F.filter(F.sequence(F.lit(0), size - 1), lambda i: same(i, i - 1) | same(i, i + 1))
        return F.sort_array(F.transform(repeated, lambda i: F.get(placed, i)["at"]))

    def covered(at: Column) -> Column:
        return F.aggregate(at, F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
                           lambda acc, i: F.struct((acc["n"] + F.least(F.lit(WINDOW), i - acc["last"])).alias("n"),
                                                   i.alias("last")))["n"]

    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    # One-element arrays hand each intermediate array on as a lambda's
    # variable, so that it is computed once for a text.
    counted = F.transform(F.transform(F.array(placed), starts), covered)[0]
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), counted).otherwise(0)


def measures(docs: DataFrame) -> DataFrame:
    """What the rules look at, one row per document: counts, and two histograms as arrays of counts."""
    lines = F.filter(F.split("text", "\n", -1), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    return (docs
            .withColumn("words", _words(F.col("text")))
            .withColumn("glued", F.array_join("words", ""))
            .withColumn("common", F.concat(
                F.lit(" "), F.array_join(F.filter("words", lambda w: w.isin(BINS)), "  "), F.lit(" ")))
            .withColumn("lines", lines)
            .withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
            .withColumn("pairs", _doubled("hashes", 1))
            .withColumn("fours", _doubled("pairs", 2))
            .withColumn("windows", _windows())
            .withColumn("classes", _class_counts(F.col("glued")))
            .select("doc_id", "lang",
                    F.size("words").cast("long").alias("n_words"),
                    F.length("glued").cast("long").alias("word_chars"),
                    F.col("classes")[0].cast("long").alias("n_symbols"),
                    (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                    F.coalesce(_repeated_words(F.col("windows")), F.lit(0)).cast("long").alias("n_repeat_words"),
                    "classes", _common_counts(F.col("common"), F.size("words")).alias("common")))


def _shares(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0), lambda a, c: a + c)
    return F.transform(counts, lambda c: c / F.greatest(total, F.lit(1)))


def language_references(measured: DataFrame) -> dict[str, list[tuple[float, ...]]]:
    """The mean shares of each known language over all documents that are long enough to judge.

    At most one entry for each language of ``COMMON_WORDS``, each of fixed
    length, whatever the size of the corpus.
    """
    judged = measured.filter(F.col("lang").isin(*COMMON_WORDS) & ~base_failed() & (F.col("n_words") >= MIN_JUDGED_WORDS))
    found: dict[str, list[tuple[float, ...]]] = {"classes": [], "common": []}
    for name, size in (("classes", 4), ("common", len(BINS) + 1)):
        shares = judged.select("lang", _shares(F.col(name)).alias("s"))
        for row in shares.groupBy("lang").agg(*[F.avg(F.col("s")[i]).alias(f"b{i}") for i in range(size)]).collect():
            found[name].append(tuple(row[1:]))
    return found


def _distance(shares: Column, reference: tuple[float, ...]) -> Column:
    """Jensen-Shannon distance (base 2, so from 0 to 1)."""
    def pull(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(shares, F.array(*map(F.lit, reference)), lambda p, q: pull(p, q) + pull(q, p))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, x: a + x) / 2, F.lit(0.0)))


def _nearest(counts: str, references: list[tuple[float, ...]]) -> Column:
    distances = [_distance(_shares(F.col(counts)), r) for r in references]
    return F.array_min(F.array(*distances)) if distances else F.lit(0.0)


def base_failed() -> Column:
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))


def judge(docs: DataFrame) -> DataFrame:
    """One row per document: its counts, ``base_failed``, both distances and ``kept``."""
    measured = cut_lineage(measures(with_language(docs)), "quality-measures")
    references = language_references(measured)
    distribution_ok = ((F.col("n_words") < MIN_JUDGED_WORDS)
                       | ((F.col("class_distance") <= MAX_CLASS_DISTANCE)
                          & (F.col("word_distance") <= MAX_WORD_DISTANCE)))
    return (measured
            .withColumn("class_distance", _nearest("classes", references["classes"]))
            .withColumn("word_distance", _nearest("common", references["common"]))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    base_failed().alias("base_failed"), (~base_failed() & distribution_ok).alias("kept"),
                    "class_distance", "word_distance"))
