"""Score document toxicity with the clause grammar and fit the model to labelled examples.

The grammar's structure is fixed. Training learns three things: a lexicon of insult words and stems
in any language, a weight for each clause type, and the coefficients that convert a document's
clause scores into a probability.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteledger.llm.tasks import (
    map_batches,
    slice_by_bytes,
    sanitize_text,
    unused_column_name,
    with_computed_columns,
)
from siteledger.llm.toxicity_grammar import (
    CLAUSE_WEIGHTS,
    SEED_INSULTS,
    STEM_LENGTHS,
    STEM_MARK,
    ClauseGrammar,
    get_lexicon_keys,
    extract_tokens,
)
from siteledger.plans.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)

_CLAUSES_TYPE = pa.list_(
    pa.struct({"start": pa.int32(), "stop": pa.int32(), "score": pa.float64()})
)

#: Expected number of insults in a vocabulary. Sets the prior that any given word is an insult.
_EXPECTED_INSULTS = 50
_SEED_PRIOR_ODDS = 20.0

#: Minimum number of distinct words in toxic examples that must share a prefix for it to be a stem.
_MIN_FORMS = 3

#: Candidate factors by which an insult multiplies the odds that its document is toxic.
_ODDS_RATIOS = (10.0, 300.0)

#: Strength threshold for inclusion in the lexicon. The grammar would round lower values to zero.
_MIN_STRENGTH = 0.05

#: With these defaults, one targeted insult or two untargeted ones classify a text as toxic.
_PRIOR_COEFFICIENTS = (-4.0, 4.5, 0.0)

#: Prior precision (L2 regularisation strength) for the coefficients and the log clause weights.
_COEFFICIENT_PRECISION = 1.0
_WEIGHT_PRECISION = 16.0


@dataclass(frozen=True)
class ToxicityModel:
    """Model parameters: insult strengths, clause type weights and three logistic coefficients.

    The coefficients are for the intercept, total clause score and text length; see
    `_build_features`. The default model covers only common English insults.
    """

    insults: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(SEED_INSULTS, 1.0)
    )
    coefficients: tuple[float, ...] = _PRIOR_COEFFICIENTS
    weights: Mapping[str, float] = field(default_factory=CLAUSE_WEIGHTS.copy)


def score_toxicity(
    docs_df: DataFrame,
    model: ToxicityModel,
    text: str = "text",
    output_col: str = "toxicity",
) -> DataFrame:
    """Add a struct column ``output_col`` with a ``score`` from 0 to 1 and the matched ``clauses``.

    Each score depends only on the row's full text. Each clause has zero-based ``start`` and
    ``stop`` code point offsets and its own ``score``. Null or empty texts have no clauses and
    score like harmless text. All rows, including duplicates, and all other columns are preserved.
    Empty input produces empty output.
    """
    grammar_bc = docs_df.sparkSession.sparkContext.broadcast(
        ClauseGrammar(model.insults, model.weights)
    )
    coefficients = np.array(model.coefficients)

    def score_batch(texts: pa.Array) -> pa.Array:
        parsed_docs = [grammar_bc.value.read(value.as_py()) for value in texts]
        total_scores = np.array(
            [sum(match.score for match in doc.matches) for doc in parsed_docs]
        )
        features = _build_features(
            total_scores, np.array([doc.n_tokens for doc in parsed_docs])
        )
        probs = _logistic((features * coefficients).sum(axis=1))
        clauses = pa.array([doc.matches for doc in parsed_docs], _CLAUSES_TYPE)
        results = pa.StructArray.from_arrays([probs, clauses], ["score", "clauses"])
        return pa.StructArray.from_arrays([results], [output_col])

    fields_ddl = (
        "score double, clauses array<struct<start int, stop int, score double>>"
    )
    return with_computed_columns(
        docs_df,
        score_batch,
        f"`{output_col}` struct<{fields_ddl}>",
        sanitize_text(text),
    )


def drop_toxic(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = 0.5, text: str = "text"
) -> DataFrame:
    """Return the rows that `score_toxicity` scores below ``threshold``, with columns unchanged."""
    temp_col = unused_column_name(docs_df, "_toxicity")
    scored_df = score_toxicity(docs_df, model, text, temp_col)
    return scored_df.where(F.col(temp_col)["score"] < threshold).drop(temp_col)


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_examples: int = 100_000,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Fit a model to the documents labelled 0 or 1 in ``labels_df``.

    Samples at most ``max_examples`` labelled ids by hash, which bounds the data broadcast or
    collected. The lexicon includes every word and stem in the sample above the strength threshold.
    Null ids and labels are ignored. Texts are deduplicated and labelled toxic if any copy is.
    Returns the default model unless both classes are present.
    """
    sampled_labels_df = (
        labels_df.select(
            F.col(doc_id).alias("doc_id"), (F.col(label) == 1).alias("toxic")
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    labelled_df = docs_df.select(
        F.col(doc_id).alias("doc_id"), sanitize_text(text).alias("text")
    ).join(F.broadcast(sampled_labels_df), "doc_id")
    with scratch_scope():
        examples_df, class_counts = materialize_with_metrics(
            labelled_df.groupBy("text").agg(F.max("toxic").alias("toxic")),
            toxic=F.count_if("toxic"),
            clean=F.count_if(~F.col("toxic")),
        )
        if not (class_counts["toxic"] and class_counts["clean"]):
            return ToxicityModel()
        insults, *leave_one_out_lexicons = _build_lexicons(examples_df)
        return ToxicityModel(
            insults, *_calibrate(_described(examples_df, leave_one_out_lexicons))
        )


def _build_lexicons(examples_df: DataFrame) -> list[dict[str, float]]:
    """Build the full lexicon of insult strengths and two leave-one-out variants.

    The variants subtract one from each entry's clean count and toxic count, respectively.
    """
    word_counts_df, totals = materialize_with_metrics(
        map_batches(
            examples_df, _count_words, "word string, toxic bigint, clean bigint"
        )
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")),
        toxic=F.sum("toxic"),
        clean=F.sum("clean"),
        words=F.count("*"),
    )
    base_odds = ((totals["toxic"] or 0) + 1) / ((totals["clean"] or 0) + 1)
    is_seed = F.col("word").isin(SEED_INSULTS)
    prior = _EXPECTED_INSULTS / (totals["words"] + 10 * _EXPECTED_INSULTS)
    prior_odds = F.when(is_seed, _SEED_PRIOR_ODDS).otherwise(prior)
    strengths = [
        _insult_strength(
            F.col("toxic") - held_out_toxic,
            F.col("clean") - held_out_clean,
            prior_odds,
            base_odds,
        )
        for held_out_toxic, held_out_clean in ((0, 0), (0, 1), (1, 0))
    ]

    # Capping by context count can only lower a word's strength, so filter candidates first.
    terms_df = word_counts_df.unionByName(_count_stems(word_counts_df))
    candidates_df = materialize(
        terms_df.where(is_seed | (F.greatest(*strengths) > _MIN_STRENGTH))
    )
    context_counts_df = _count_contexts(
        examples_df, {word for (word,) in candidates_df.select("word").collect()}
    )
    seeds_df = examples_df.sparkSession.range(1).select(
        F.explode(F.lit(SEED_INSULTS)).alias("word")
    )
    rows = sorted(
        candidates_df.join(seeds_df, "word", "full")
        .join(context_counts_df, "word", "left")
        .fillna(0)
        .withColumn("toxic", F.least("toxic", "contexts"))
        .select("word", F.array(*strengths))
        .collect()
    )
    return [
        {word: values[i] for word, values in rows if values[i] > _MIN_STRENGTH}
        for i in range(len(strengths))
    ]


def _insult_strength(
    n_toxic: Column, n_clean: Column, prior_odds: Column, base_odds: float
) -> Column:
    """Return the posterior probability that a word is an insult, times its smoothed toxic rate."""
    n_toxic = F.greatest(n_toxic, F.lit(0))
    n_total = n_toxic + F.greatest(n_clean, F.lit(0))

    def likelihood_ratio(odds_ratio: float) -> Column:
        normaliser = (1 + odds_ratio * base_odds) / (1 + base_odds)
        return F.exp(n_toxic * math.log(odds_ratio) - n_total * math.log(normaliser))

    posterior_odds = (
        prior_odds * sum(map(likelihood_ratio, _ODDS_RATIOS)) / len(_ODDS_RATIOS)
    )
    return (1 - 1 / (1 + posterior_odds)) * (n_toxic + 1) / (n_total + 1)


def _count_words(batches):
    """Yield each word's document frequency by class, processing a few megabytes at a time."""
    for batch in batches:
        for is_toxic in (False, True):
            class_texts = batch["text"].filter(pc.equal(batch["toxic"], is_toxic))
            for texts in slice_by_bytes(class_texts):
                doc_freqs = Counter()
                for value in texts:
                    doc_freqs.update(set(extract_tokens(value.as_py())))
                counts = np.fromiter(doc_freqs.values(), np.int64)
                words = pa.array(doc_freqs.keys(), pa.string())
                yield pa.record_batch(
                    {
                        "word": words,
                        "toxic": counts * is_toxic,
                        "clean": counts * (not is_toxic),
                    }
                )


def _count_stems(word_counts_df: DataFrame) -> DataFrame:
    """Aggregate word counts by stem so the lexicon generalises to unseen forms of an insult.

    The toxic count is the number of distinct word forms, while clean counts are summed. This
    prevents one frequent insult from flagging unrelated words with the same prefix.
    """
    word = F.col("word")
    stems = [
        F.when(
            F.length(word) > length, F.concat(word.substr(1, length), F.lit(STEM_MARK))
        )
        for length in STEM_LENGTHS
    ]
    return (
        word_counts_df.withColumn("word", F.explode(F.array_compact(F.array(*stems))))
        .groupBy("word")
        .agg(
            F.count_if(F.col("toxic") > 0).alias("toxic"), F.sum("clean").alias("clean")
        )
        .where(F.col("toxic") >= _MIN_FORMS)
    )


def _count_contexts(examples_df: DataFrame, candidates: set[str]) -> DataFrame:
    """Count the distinct contexts of each candidate word or stem in toxic examples.

    A context is the pair of tokens around the first occurrence in an example. Near-duplicates of
    a toxic text repeat its harmless rare words, but always in the same context. Capping a word's
    toxic count at its context count keeps those words out of the lexicon.
    """
    candidates_bc = examples_df.sparkSession.sparkContext.broadcast(candidates)

    def extract_contexts(batches):
        for batch in batches:
            for texts in slice_by_bytes(batch["text"]):
                pairs = set()
                for value in texts:
                    pairs.update(
                        _find_first_contexts(
                            extract_tokens(value.as_py()), candidates_bc.value
                        ).items()
                    )
                row_type = pa.struct({"word": pa.string(), "context": pa.string()})
                yield pa.RecordBatch.from_struct_array(pa.array(list(pairs), row_type))

    contexts_df = map_batches(
        examples_df.where("toxic"), extract_contexts, "word string, context string"
    )
    return contexts_df.groupBy("word").agg(
        F.count_distinct("context").alias("contexts")
    )


def _find_first_contexts(tokens: list[str], candidates: set[str]) -> dict[str, str]:
    contexts, seen = {}, set()
    for prev_token, token, next_token in zip(["", *tokens], tokens, [*tokens[1:], ""]):
        if token not in seen:
            seen.add(token)
            for term in candidates.intersection(get_lexicon_keys(token)):
                contexts.setdefault(term, f"{prev_token} {next_token}")
    return contexts


def _described(
    examples_df: DataFrame, lexicons: Sequence[Mapping[str, float]]
) -> np.ndarray:
    """Build the deduplicated training matrix used for calibration.

    Each row holds the amount of each clause type, the token count, the label and the number of
    examples with those values. Examples are parsed with a leave-one-out lexicon to avoid target
    leakage, which would make them easier to classify than unseen documents.
    """
    grammars_bc = examples_df.sparkSession.sparkContext.broadcast(
        list(map(ClauseGrammar, lexicons))
    )

    def extract_features(texts: pa.Array, is_toxic: pa.Array) -> pa.Array:
        labels = is_toxic.to_pylist()
        parsed_docs = [
            grammars_bc.value[label].read(value.as_py())
            for value, label in zip(texts, labels)
        ]
        rows = [
            [*doc.amounts.values(), doc.n_tokens, float(label)]
            for doc, label in zip(parsed_docs, labels)
        ]
        return pa.StructArray.from_arrays(
            [pa.array(rows, pa.list_(pa.float64()))], ["row"]
        )

    input_cols = F.col("text"), F.col("toxic")
    grouped = with_computed_columns(
        examples_df, extract_features, "row array<double>", *input_cols
    ).groupBy("row")
    return np.array(sorted([*row, count] for row, count in grouped.count().collect()))


def _calibrate(
    training_matrix: np.ndarray,
) -> tuple[tuple[float, ...], dict[str, float]]:
    """Jointly fit the coefficients and clause weights using damped Gauss-Newton steps.

    Both are regularised towards their priors, so an unobserved clause type keeps its prior weight.
    """
    amounts, (n_tokens, labels, counts) = (
        training_matrix[:, :-3],
        training_matrix[:, -3:].T,
    )
    prior = np.array([*_PRIOR_COEFFICIENTS, *np.log(list(CLAUSE_WEIGHTS.values()))])
    precision = np.repeat(
        [_COEFFICIENT_PRECISION, _WEIGHT_PRECISION], [3, len(CLAUSE_WEIGHTS)]
    )
    params = prior.copy()
    for _ in range(200):
        clause_scores = amounts * np.exp(params[3:])
        total_scores = clause_scores.sum(axis=1)
        features = _build_features(total_scores, n_tokens)
        probs = _logistic(features @ params[:3])
        jacobian = np.hstack(
            [features, params[1] * clause_scores / (1 + total_scores[:, None])]
        )
        gradient = jacobian.T @ (counts * (probs - labels)) + precision * (
            params - prior
        )
        hessian = jacobian.T * (counts * probs * (1 - probs)) @ jacobian + np.diag(
            precision
        )
        step = np.linalg.solve(hessian, gradient)
        params -= step / max(1.0, np.abs(jacobian @ step).max() / 2)
    return tuple(params[:3].tolist()), dict(
        zip(CLAUSE_WEIGHTS, np.exp(params[3:]).tolist())
    )


def _build_features(total_scores: np.ndarray, n_tokens: np.ndarray) -> np.ndarray:
    """Build the feature matrix: intercept, log-scaled total clause score and log-scaled length."""
    return np.column_stack(
        [np.ones(len(total_scores)), np.log1p(total_scores), np.log1p(n_tokens / 1000)]
    )


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
