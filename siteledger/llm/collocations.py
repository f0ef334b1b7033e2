"""Mine collocations: strongly associated word sequences such as names, terms and boilerplate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteledger.llm.phrase_counts import count_frequent_phrases
from siteledger.plans.joins import broadcast_if_small, splittable_join
from siteledger.plans.ranking import with_global_row_number

#: The score of a phrase whose subphrases only occur together.
MAX_SCORE = 1_000_000

_PHRASE_KEYS = ["lang", "phrase"]


def mine_collocations(
    docs: DataFrame,
    top: int = 2000,
    min_count: int = 30,
    max_words: int = 4,
    nested_percent: int = 80,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Return the ``top`` phrases per language by `score_phrases`, with a 1-based ``rank``.

    Score ties are broken by descending count, then by UTF-8 byte order. See
    `count_frequent_phrases` for the definition of a phrase. As in that function, a null language
    becomes "und", null or empty text has no words, long text is not truncated, duplicate rows are
    all counted, empty input gives empty output, and other columns are ignored.
    """
    phrase_counts = count_frequent_phrases(
        docs, min_count, max_words, text=text_col, lang=lang_col
    )
    # Phrases may be skewed toward one language, so number them with a distributed global sort.
    sort_cols = ["lang", F.desc("score"), F.desc("count"), "phrase"]
    ranked_phrases = with_global_row_number(
        score_phrases(phrase_counts, nested_percent), sort_cols, "rank"
    )
    word_totals = phrase_counts.where(F.col("n_words") == 0).select(
        "lang", F.col("count").alias("lang_words")
    )
    lang_stats = (
        ranked_phrases.groupBy("lang")
        .agg(F.min("rank").alias("before"))
        .join(word_totals, "lang")
    )
    return (
        splittable_join(ranked_phrases, broadcast_if_small(lang_stats), "lang")
        .withColumn("rank", F.col("rank") - F.col("before") + 1)
        .where(F.col("rank") <= top)
        .drop("before")
    )


def score_phrases(phrase_counts: DataFrame, nested_percent: int = 80) -> DataFrame:
    """Score the multi-word phrases in ``phrase_counts``, the output of `count_frequent_phrases`.

    A phrase's ``score`` is the minimum over its split points, with ties going to the first split.
    Each split is scored by the Dice coefficient ``2 * count / (left_count + right_count)`` in
    millionths, rounded down and exact for any count. A phrase is dropped as a nested fragment if a
    longer frequent phrase contains it and has at least ``nested_percent`` percent of its count.
    """
    candidates = phrase_counts.where(F.col("n_words") > 1).withColumn(
        "words", F.split("phrase", " ")
    )
    n_words = F.col("n_words")
    split_point = F.col("cut")
    splits = (
        candidates.join(_max_enclosing_counts(candidates), _PHRASE_KEYS, "left")
        .where(
            F.isnull("most")
            | (100 * _to_decimal("most") < nested_percent * _to_decimal("count"))
        )
        .withColumn("cut", F.explode(F.sequence(F.lit(1), n_words - 1)))
    )
    # Every subphrase of a frequent phrase is also frequent, so the join always finds a match.
    for count_col, subphrase in {
        "left_count": _subphrase(1, split_point),
        "right_count": _subphrase(split_point + 1, n_words),
    }.items():
        subphrase_counts = phrase_counts.where(n_words > 0).select(
            "lang", "phrase", "count"
        )
        splits = splittable_join(
            splits.withColumn("part", subphrase),
            subphrase_counts.toDF("lang", "part", count_col),
            ["lang", "part"],
        )
    denominator = _to_decimal("left_count") + _to_decimal("right_count")
    score = F.call_function("div", 2 * MAX_SCORE * _to_decimal("count"), denominator)
    min_score_split = F.min(
        F.struct(score.alias("score"), "cut", "left_count", "right_count")
    )
    return (
        splits.groupBy(*_PHRASE_KEYS, "count")
        .agg(min_score_split.alias("weakest"))
        .select(*_PHRASE_KEYS, "count", "weakest.*")
    )


def _max_enclosing_counts(candidates: DataFrame) -> DataFrame:
    """For each subphrase, return the maximum count of a longer enclosing candidate as ``most``."""
    n_words = F.col("n_words")
    length = F.col("length")
    return (
        candidates.where(n_words > 2)
        .withColumn("length", F.explode(F.sequence(F.lit(2), n_words - 1)))
        .withColumn("first", F.explode(F.sequence(F.lit(1), n_words - length + 1)))
        .groupBy("lang", _subphrase(F.col("first"), length).alias("phrase"))
        .agg(F.max("count").alias("most"))
    )


def _subphrase(start: Column | int, length: Column) -> Column:
    return F.array_join(F.slice("words", start, length), " ")


def _to_decimal(col_name: str) -> Column:
    return F.col(col_name).cast("decimal(20)")
