"""A positional inverted index of a corpus, with exact phrase and proximity search.

The index is partitioned by document: each task writes the postings of its own texts, clustered by
term. Building it therefore needs no shuffle, and a frequent term's posting list is spread over all
files. A search starts from the posting list of each phrase's rarest term and intersects it with the
other terms' lists, shifted by their offsets. Every step is a built-in DataFrame operation.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.llm.tasks import sanitize_text
from siteledger.plans.joins import broadcast_if_small, splittable_join
from siteledger.plans.scratch import materialize, release
from siteledger.plans.vocabulary import collect_sorted

#: A word is a run of ASCII letters, digits and any non-ASCII characters.
_WORD_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Sentinel term that ends every text, so its postings list the documents and their lengths.
#: It is the only term with a null hash.
_END_MARKER = ""

#: Size of the bitmap filter of candidate documents: at most two million 64-bit words.
_FILTER_BITS = 1 << 27

#: Maximum number of terms pushed down to a scan. More would hit nearly every page of a file anyway.
_LISTED_TERMS = 128

_CANDIDATE_KEYS = ["phrase", "doc", "anchor"]


@dataclass(frozen=True)
class PositionalIndex:
    """A persisted index. ``doc`` is a surrogate key for each indexed row, independent of its id."""

    #: One row per word occurrence: ``term``, ``doc``, zero-based ``position`` and ``term_hash``.
    postings: DataFrame
    #: One row per document: ``doc``, ``doc_id`` and ``n_words``.
    documents: DataFrame

    def postings_around(self, terms: DataFrame) -> DataFrame:
        """Return all postings of each ``term`` in ``terms``, including hash collisions.

        Only hashes are compared, so the term strings of all other postings are never decoded.
        """
        hashes = _distinct_term_hashes(terms)
        return splittable_join(self._pages_of(hashes), hashes, "term_hash", "left_semi")

    def frequencies(self, terms: DataFrame) -> DataFrame:
        """Return the posting ``count`` per ``term_hash`` of ``terms``, omitting absent hashes."""
        hashes = _distinct_term_hashes(terms)
        counts = self._pages_of(hashes).groupBy("term_hash").count()
        return counts.join(hashes, "term_hash", "left_semi")

    def _pages_of(self, hashes: DataFrame) -> DataFrame:
        """Push a small set of hashes down to the scan, or return all postings for a large set.

        Files are sorted by ``term_hash``, so the filter reads only the matching Parquet pages.
        """
        hash_rows = collect_sorted(hashes, _LISTED_TERMS)
        if hash_rows is None:
            return self.postings
        return self.postings.where(
            _has_hash_among([term_hash for (term_hash,) in hash_rows])
        )


def write_index(
    docs: DataFrame, path: str, doc_id: str = "doc_id", text: str = "text"
) -> PositionalIndex:
    """Index every word of every text in one pass, writing to the new directory ``path``.

    A null or empty text has no words. Each row is a separate document, even if it is a duplicate
    or its id is null. An empty table gives an empty index, and other columns are ignored.
    """
    rows = docs.select(
        F.monotonically_increasing_id().alias("doc"),
        F.col(doc_id).alias("doc_id"),
        F.col(text).alias("text"),
    )
    words = rows.select(
        "doc",
        "doc_id",
        F.posexplode(_split_padded_words("text")).alias("place", "word"),
    )
    postings = words.where(F.col("place") > 0).select(
        _normalize_term(F.col("word")).alias("term"),
        "doc",
        (F.col("place") - 1).alias("position"),
        F.when(F.col("word") == _END_MARKER, F.col("doc_id")).alias("doc_id"),
    )
    # A single numeric sort key enables radix sort and still clusters each term's postings.
    sorted_postings = postings.sortWithinPartitions(_term_hash()).select(
        "*", _term_hash()
    )
    sorted_postings.write.parquet(path, compression="zstd")
    return read_index(docs.sparkSession, path)


def read_index(spark: SparkSession, path: str) -> PositionalIndex:
    """Load an index written by `write_index`. It can be reused across searches."""
    raw_postings = spark.read.parquet(path)
    end_markers = raw_postings.where(F.col("term") == _END_MARKER)
    return PositionalIndex(
        postings=raw_postings.where(F.isnotnull("term_hash")).drop("doc_id"),
        documents=end_markers.select(
            "doc", "doc_id", F.col("position").cast("bigint").alias("n_words")
        ),
    )


def extract_terms(text: Column | str) -> Column:
    """Tokenize a text into index terms, lower-casing only A-Z."""
    return F.transform(
        F.array_remove(_split_padded_words(text), _END_MARKER), _normalize_term
    )


def find_phrases(
    index: PositionalIndex, phrases: DataFrame, slop: int = 0
) -> DataFrame:
    """Find all phrase matches, returning ``phrase``, ``doc`` and the word range ``[start, stop)``.

    ``phrases`` has a unique, non-null key ``phrase`` and its ``terms``. A match has all the terms
    in order, with at most ``slop`` other words among them. With slop, each position of the phrase's
    rarest term yields its shortest match. A phrase without terms has no matches.

    The posting lists of the two rarest terms are fetched in one scan and intersected first. The
    long lists of the common terms are then read only for the remaining candidate documents. Hashes
    determine what is read and which term is considered the rarest, but matching compares the terms
    themselves. The join key includes document and position, so neither a frequent term nor a
    heavily duplicated passage causes skew.
    """
    if slop < 0:
        raise ValueError("slop must not be negative")
    plans = materialize(_order_terms_by_frequency(index, phrases))
    steps = F.col("steps")
    rarest = broadcast_if_small(plans.select("phrase", steps[0]["term"].alias("term")))
    second_rarest = plans.select(
        "phrase", F.inline(F.array(F.coalesce(F.get(steps, 1), steps[0])))
    )
    two_rarest = plans.select(F.inline(F.slice(steps, 1, 2)))
    rare_index = replace(index, postings=materialize(index.postings_around(two_rarest)))
    anchors = splittable_join(rare_index.postings, rarest, "term").select(
        "phrase", "doc", F.col("position").alias("anchor")
    )
    candidates = _match_term_positions(
        rare_index.postings_around(second_rarest), anchors, second_rarest, slop
    ).select(*_CANDIDATE_KEYS)
    candidates = materialize(candidates.distinct() if slop else candidates)
    release(rare_index.postings)

    all_steps = plans.select("phrase", F.inline(steps))
    candidate_index = replace(
        index, postings=_prefilter_postings(index.postings, candidates)
    )
    term_matches = _match_term_positions(
        candidate_index.postings_around(all_steps), candidates, all_steps, slop
    )
    extents = plans.select(
        "phrase",
        (-F.array_min("steps.offset")).alias("left"),
        F.array_max("steps.offset"),
    ).toDF("phrase", "left", "right")
    return _filter_complete_matches(term_matches, broadcast_if_small(extents), slop)


def _split_padded_words(text: Column | str) -> Column:
    """Split a text into words, with an empty string at each end of the array."""
    return F.split(
        F.concat(F.lit(" "), sanitize_text(text), F.lit(" ")), _WORD_SEPARATOR_PATTERN
    )


def _normalize_term(word: Column) -> Column:
    """Lower-case only A-Z. ``lower`` is much faster, but would also change non-ASCII letters."""
    is_ascii = F.octet_length(word) == F.length(word)
    return (
        F.when(is_ascii, F.lower(word))
        .when(
            word.rlike("[A-Z]"),
            F.translate(word, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()),
        )
        .otherwise(word)
    )


def _term_hash() -> Column:
    return F.when(F.col("term") != _END_MARKER, F.hash("term")).alias("term_hash")


def _distinct_term_hashes(terms: DataFrame) -> DataFrame:
    return broadcast_if_small(terms.select(_term_hash()).dropna().distinct())


def _has_hash_among(hashes: list[int]) -> Column:
    """Build a balanced OR tree of equality predicates on ``term_hash``.

    With a long IN list, Parquet would skip pages only by the list's min/max range.
    """
    if len(hashes) < 2:
        return F.col("term_hash").isin(hashes)
    middle = len(hashes) // 2
    return _has_hash_among(hashes[:middle]) | _has_hash_among(hashes[middle:])


def _order_terms_by_frequency(index: PositionalIndex, phrases: DataFrame) -> DataFrame:
    """Build each phrase's ``steps``: terms by ascending frequency, with offsets from the rarest.

    A phrase is dropped if any of its term hashes is missing from the corpus.
    """
    terms = phrases.select("phrase", F.posexplode("terms").alias("place", "term"))
    hashed_terms = terms.select("*", _term_hash())
    ranked_terms = (
        splittable_join(hashed_terms, index.frequencies(terms), "term_hash", "left")
        .groupBy("phrase")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "place", "term"))).alias(
                "ranked"
            )
        )
    )
    rarest = F.col("ranked")[0]

    def to_step(entry: Column) -> Column:
        offset = entry["place"] - rarest["place"]
        return F.struct(entry["term"].alias("term"), offset.alias("offset"))

    return ranked_terms.where(rarest["count"].isNotNull()).select(
        "phrase", F.transform("ranked", to_step).alias("steps")
    )


def _prefilter_postings(postings: DataFrame, candidates: DataFrame) -> DataFrame:
    """Filter postings to candidate documents with a hashed bitmap, allowing a few false positives.

    The bitmap has a fixed size, so it can be broadcast regardless of the number of candidates.
    """
    slot = F.pmod(F.xxhash64("doc"), F.lit(_FILTER_BITS))
    word_index = F.shiftright(slot, 6).alias("word")
    bit_index = (slot % 64).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
    bitmap = candidates.groupBy(word_index).agg(F.bit_or(mask).alias("bits"))
    joined = postings.select("*", word_index).join(F.broadcast(bitmap), "word")
    return joined.where(F.getbit("bits", bit_index) == 1).select(*postings.columns)


def _match_term_positions(
    postings: DataFrame, candidates: DataFrame, steps: DataFrame, slop: int
) -> DataFrame:
    """Return candidate steps whose term occurs at its ``offset`` or ``shift`` words further out."""
    position = (
        F.col("anchor")
        + F.col("offset")
        + F.sign("offset").cast("int") * F.col("shift")
    )
    expected_positions = (
        splittable_join(candidates, broadcast_if_small(steps), "phrase")
        .withColumn("shift", F.explode(F.sequence(F.lit(0), F.lit(slop))))
        .withColumn("position", position)
    )
    # Use null-safe equality: plain equality pushes a null check into the scan, decoding every term.
    join_keys = ["doc", "position", "term"]
    aliased_postings = postings.select(
        *[F.col(key).alias(f"listed_{key}") for key in join_keys]
    )
    join_conditions = [
        F.col(key).eqNullSafe(F.col(f"listed_{key}")) for key in join_keys
    ]
    return expected_positions.join(
        aliased_postings.hint("merge"), join_conditions, "left_semi"
    )


def _filter_complete_matches(
    term_matches: DataFrame, extents: DataFrame, slop: int
) -> DataFrame:
    """Keep the candidates whose terms all match in order within the slop."""
    term_match = F.struct(
        F.abs("offset").alias("distance"), "shift", F.sign("offset").alias("side")
    )
    grouped_matches = term_matches.groupBy(*_CANDIDATE_KEYS).agg(
        F.sort_array(F.collect_list(term_match)).alias("places")
    )
    left, right = F.col("left"), F.col("right")
    return (
        splittable_join(grouped_matches, extents, "phrase")
        .withColumns(
            {
                "start": F.col("anchor") - left - _min_shift(-1, left),
                "stop": F.col("anchor") + right + _min_shift(1, right) + 1,
            }
        )
        .where(F.col("stop") - F.col("start") <= left + right + 1 + slop)
        .select("phrase", "doc", "start", "stop")
    )


def _min_shift(side: int, n_terms: Column) -> Column:
    """Return the smallest shift matching all terms on one side of the anchor, or null if none."""

    def advance(acc: Column, term_match: Column) -> Column:
        is_next = (term_match["side"] == side) & (
            term_match["distance"] == acc["distance"] + 1
        )
        return F.when(
            is_next & (term_match["shift"] >= acc["shift"]), term_match
        ).otherwise(acc)

    return F.aggregate(
        "places",
        F.col("places")[0],
        advance,
        lambda acc: F.when(acc["distance"] == n_terms, acc["shift"]),
    )
