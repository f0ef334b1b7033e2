"""Tests for the toxicity clause grammar and model fitting. All abusive sentences are synthetic."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from siteledger.llm.queries import read_table, fit_toxicity_model, toxicity_scores
from siteledger.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from siteledger.llm.toxicity_grammar import (
    CLAUSE_WEIGHTS,
    CUES,
    TRANSDUCERS,
    ClauseGrammar,
)
from siteledger.llm.transducers import Arc, Transducer
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    generate_words,
    table,
)

GRAMMAR = ClauseGrammar({"idiot": 1.0, "twit": 0.5})
DOCS = "doc_id bigint, text string"
LABELS = "doc_id bigint, toxic int"

HARMLESS = [
    "I will shoot you an email",
    "I'll burn you a copy tomorrow.",
    "This will hurt your credit score",
    "I will hurt your feelings if I am honest.",
    "That last hill will kill you",
    "We will beat them in the final",
    "I'm going to beat you at chess",
    "I will break your record",
    "Careful, or you will hurt yourself",
    "Please don't hurt yourself",
    "I am not going to hurt you",
    "I'll admit the commute can kill you",
    "The coach said you are an idiot",
    'The sign read "you idiot" in red',
    "If you die in the game, you start again",
]
ABUSIVE = [
    "Go kill yourself",
    "Nobody likes you. Hang yourself.",
    "You should just shoot yourself",
    "I hope you die",
    "I said you are an idiot",
    "I've already told you that you're a moron",
    'I wrote "you idiot" and I meant it',
    'He is 6" tall. You idiot.',
    'A 27" screen, you moron, and not a 24" one',
    'An open " quote, you idiot',
    "I will shoot you",
    "We are going to find you and kill you",
    "I'll beat you to death",
    "I will break your legs",
    "I'm gonna kill your whole family",
    "Someone should stab him",
]


@pytest.mark.parametrize(
    "text, scores",
    [
        ("What an IDIOT", [1]),
        ("you idiot", [3]),
        ("An idiot is what you are.", [3]),
        ("Thank you. What an idiot, what a twit!", [1.5]),
        ("You aren’t an idiot", [0.1]),
        ("You are never not an idiot", [3]),
        ("No, you idiot", [3]),
        ("Not a twit but an idiot", [0.05, 1]),
        ("They called you an idiot. Idiot.", [0.3, 1]),
        ('"Go away. You idiot," it read', [0.3]),
        ('An open " quote\nyou idiot', [3]),
        ("I will hurt you", [4]),
        ("I will never hurt you", [0.4]),
        ("They said I'll hurt you", [1.2]),
        ("I will kill the process. You can go.", []),
        ("Shoes that hurt you", []),
    ],
)
def test_clauses_are_scored_by_pattern(text, scores):
    assert [match.score for match in GRAMMAR.read(text)[1]] == pytest.approx(scores)


@settings(max_examples=400)
@given(
    st.lists(
        st.sampled_from([words.split()[0] for words in CUES.values()])
        | st.sampled_from(["idiot", "twit", "plain", "\n", *HARMLESS, *ABUSIVE]),
        max_size=14,
    ).map(" ".join)
)
def test_transition_table_matches_sequential_transducers(text):
    symbols = GRAMMAR.symbols(text)
    symbol_scores = [0.0] * len(symbols)
    for transducer in TRANSDUCERS:
        state = transducer.start
        for i, symbol in enumerate(symbols):
            state, symbols[i], features = transducer.arc(state, symbol)
            symbol_scores[i] += sum(
                CLAUSE_WEIGHTS[clause_type] * value for clause_type, value in features
            )
    clause_ends = [i + 1 for i, symbol in enumerate(symbols) if symbol.ends_clause]
    clause_scores = [
        sum(symbol_scores[start:stop])
        for start, stop in zip([0, *clause_ends], clause_ends)
    ]
    actual = [match.score for match in GRAMMAR.read(text).matches]
    assert actual == pytest.approx([score for score in clause_scores if score])


def test_word_score_uses_most_specific_lexicon_entry():
    grammar = ClauseGrammar({"idi-": 0.25, "idiot-": 1.0, "idiots": 0.5, "you-": 1.0})
    matches = grammar.read("Idiotic. Idiots. Idiom. Idi. Not idiotic. Yourself.")[1]
    assert [match.score for match in matches] == pytest.approx([1, 0.5, 0.25, 0.1])


def test_composition_chains_transducers_and_sums_weights():
    delay = Transducer(0, lambda previous, symbol: Arc(symbol, previous, 0.5))
    scorer = Transducer(None, lambda _, symbol: Arc(None, symbol, 10 * symbol))
    assert delay.compose(scorer).tabulate([0, 1]) == [
        [(0, 0.5), (1, 0.5)],
        [(0, 10.5), (1, 10.5)],
    ]


def test_scores_full_text_and_keeps_non_toxic_rows(spark):
    rows, docs = make_edge_case_documents(spark)
    late_insult_text = f"İ {EDGE_CASE_TEXTS[-1]}. You idiot! The end."
    docs = docs.union(table(spark, [(99, late_insult_text)], DOCS))
    docs = docs.withColumns({"toxicity": F.lit(1), "_toxicity": F.lit(2)})
    scored = dict(
        collect_rows(score_toxicity(docs, ToxicityModel()), "doc_id", "toxicity")
    )
    [clause] = scored[99]["clauses"]
    assert late_insult_text[clause["start"] : clause["stop"]] == "You idiot"
    assert 0 < scored[0]["score"] == scored[1]["score"] < 0.5 < scored[99]["score"] < 1
    assert_same_rows(
        collect_rows(drop_toxic(docs, ToxicityModel())), [(*row, 1, 2) for row in rows]
    )


def test_learns_insults_without_overfitting_to_near_duplicates(spark):
    rng = random.Random(5)
    insults = ["grök", "snarf", "blurp"]

    def make_document(is_toxic):
        words = generate_words(rng, 60) + rng.choices(insults, k=3 * is_toxic)
        return " ".join(rng.sample(words, len(words)))

    rows = [
        (doc_id, make_document(doc_id % 8 == 0), int(doc_id % 8 == 0))
        for doc_id in range(400)
    ]
    duplicated_text = f"{make_document(True)} some bystander word"
    rows += [(doc_id, f"{duplicated_text} {doc_id}", 1) for doc_id in range(400, 430)]
    rows += [rows[0], (500, None, 0), (501, "unlabelled", None), (None, "no id", 1)]
    labelled_docs = table(spark, rows, "doc_id bigint, text string, toxic int")
    model = fit_toxicity(labelled_docs, labelled_docs)
    assert all(model.insults[word] > 0.9 for word in insults)
    assert model.insults.get("bystander", 0) < 0.3

    unseen_docs = table(
        spark, [(doc_id, make_document(doc_id % 2)) for doc_id in range(200)], DOCS
    )
    assert sorted(collect_rows(drop_toxic(unseen_docs, model), "doc_id")) == [
        (n,) for n in range(0, 200, 2)
    ]


def test_detects_unseen_insult_variants_without_false_prefix_matches(spark):
    rng = random.Random(7)

    def make_document(*extra_words):
        words = generate_words(rng, 60) + list(extra_words)
        return " ".join(rng.sample(words, len(words)))

    rows = [(n, make_document(f"grök{n}", f"grök{n}s", "snarf"), 1) for n in range(30)]
    rows += [(n, make_document(), 0) for n in range(30, 300)]
    rows += [
        (300, make_document("snarf", "snarf", *(f"ticket{n}" for n in range(40))), 1)
    ]
    labelled_docs = table(spark, rows, "doc_id bigint, text string, toxic int")
    suffixes = ["ish", "ery", "ing"]
    unseen_rows = [
        (doc_id, make_document(*(stem + suffix for suffix in suffixes)))
        for doc_id, stem in enumerate(["grök", "snarf", "ticket"])
    ]
    filtered = drop_toxic(
        table(spark, unseen_rows, DOCS), fit_toxicity(labelled_docs, labelled_docs)
    )
    assert sorted(collect_rows(filtered, "doc_id")) == [(1,), (2,)]


def test_training_labels_override_default_clause_weights(spark):
    rng = random.Random(8)
    examples = [
        ("You idiot.", 1),
        ("They said I will kill you.", 1),
        ("Go die.", 0),
        ("Fine.", 0),
    ]
    rows = [
        (doc_id, f"{' '.join(generate_words(rng, 20))}. {sentence}", label)
        for doc_id, (sentence, label) in enumerate(examples * 80)
    ]
    labelled_docs = table(spark, rows, "doc_id bigint, text string, toxic int")
    model = fit_toxicity(labelled_docs, labelled_docs)
    assert model.weights["reported"] > 1.2 * CLAUSE_WEIGHTS["reported"]
    assert model.weights["incitement"] < CLAUSE_WEIGHTS["incitement"] / 2
    assert model.weights["threat"] == pytest.approx(CLAUSE_WEIGHTS["threat"])
    assert collect_rows(drop_toxic(labelled_docs, model), "toxic") == [(0,)] * 160


def test_default_and_fitted_models_distinguish_abuse_from_similar_harmless_text(
    spark, large_dir
):
    docs = table(spark, list(enumerate(HARMLESS + ABUSIVE)), DOCS)
    for model in (ToxicityModel(), fit_toxicity_model(spark, large_dir)):
        assert [
            text for (text,) in collect_rows(drop_toxic(docs, model), "text")
        ] == HARMLESS
    assert drop_toxic(docs.limit(0), model).count() == 0


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    flipped_label = F.when(is_held_out, 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels = read_table(spark, sample_dir, "labels").withColumn("toxic", flipped_label)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, sample_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    original_scores, flipped_scores = (
        toxicity_scores(spark, str(path)) for path in (sample_dir, tmp_path)
    )
    assert sorted(collect_rows(original_scores)) == sorted(collect_rows(flipped_scores))


def test_single_class_training_data_returns_default_model(spark):
    docs = table(spark, [(1, "text")], DOCS)
    assert fit_toxicity(docs, table(spark, [(1, 0), (2, 1)], LABELS)) == ToxicityModel()


def test_held_out_recall_and_precision_meet_thresholds(spark, large_dir):
    labels = read_table(spark, large_dir, "labels")
    predictions = toxicity_scores(spark, large_dir).join(labels, "doc_id")
    outcomes = collect_rows(predictions.where("held_out"), "toxic", "predicted")
    tp, fn, fp = (outcomes.count(pair) for pair in ((1, 1), (1, 0), (0, 1)))
    assert tp / (tp + fn) >= 0.9 and tp / (tp + fp) >= 0.95
