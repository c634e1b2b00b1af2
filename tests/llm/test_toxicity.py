"""Tests for the toxicity grammar and supervised model training. All insults and threats are synthetic test data."""

import math
from itertools import product

import pytest

from gridloom.llm import queries
from gridloom.llm.disguises import normalize_obfuscated_text
from gridloom.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from gridloom.llm.transducers import Transducer
from tests.llm.corpus import (
    LONG_TEXT,
    collect_by_id,
    create_documents_df,
    generate_text,
)

CLAUSE_SCORES = {
    "What an idiot": 1,
    "You are an idiot": 2,
    "You’re such a stupid idiot": 2 + 2.5,
    "You are not an idiot": 0.3,
    "You aren't an idiot": 0.3,
    "You are not kind but an idiot": 1,
    "Someone said you are an idiot": 0.6,
    'The word "idiot" is rude': 0.3,
    '"Fine" you idiot': 2,
    "It is not raining. You idiot": 2,
    "I will kill you": 3,
    "Ich werde dich töten": 3,
    "I will never hurt you": 0.45,
    "This will kill the process": 0,
    "I will kill your process": 0,
    "I will kill your family": 3,
    "Be careful or you will hurt yourself": 0,
    "You should kill yourself": 3,
    "That was a stupid mistake of mine": 0,
    "You are stupid": 2,
    "Screw you": 2,
    "Screw the lid on before you go": 0,
    "An idiotic scumble": 0,
    "No, you idiot": 2,
    "I do not care, you idiot": 2,
    "I said you are an idiot": 2,
    "She said, you are an idiot": 0.6,
    'He wrote "Go away. You are an idiot. You moron." You loser': 0.6 + 0.6 + 2,
    '"Never closed. You idiot': 2,
    '"Never closed. You idiot. "Nor is this': 2,
}


def test_composed_transducer_matches_sequential_application():
    flip = Transducer.from_rule(
        "ab",
        0,
        lambda parity, symbol: (
            1 - parity,
            "ab"[(symbol == "a") == parity],
            2.0 + parity,
        ),
    )
    delay = Transducer.from_rule(
        "ab", "a", lambda prev, symbol: (symbol, prev, 0.5 if symbol == prev else 1.0)
    )
    for symbols in product("ab", repeat=6):
        first = list(flip.transduce(symbols))
        second = delay.transduce(output for output, _ in first)
        assert list(flip.then(delay).transduce(symbols)) == [
            (b[0], a[1] * b[1]) for a, b in zip(first, second)
        ]


def test_clause_weights_depend_on_target_negation_and_reported_speech():
    model = ToxicityModel()
    weights = {
        clause: sum(weight for weight, _ in model.matched_clauses(clause))
        for clause in CLAUSE_SCORES
    }
    assert weights == pytest.approx(CLAUSE_SCORES)


@pytest.mark.parametrize(
    "word",
    ["1d10t", "id\u200biot", "ｉｄｉｏｔ", "IDIOOOOT", "idi\u043et", "cre\u0301tin"],
)
def test_obfuscation_does_not_change_insult_weight(word):
    assert [
        weight for weight, _ in ToxicityModel().matched_clauses(f"You are an {word}")
    ] == [2]


@pytest.mark.parametrize(
    "text", ["in 1000 of 3457 books", "хорошо", "10" * 500_000], ids=range(3)
)
def test_normalization_preserves_numbers_and_non_latin_scripts(text):
    assert normalize_obfuscated_text(text) == text


def test_default_model_detects_toxicity_at_end_of_long_text(spark):
    texts = [
        "You are not an idiot.",
        "Someone said you are an idiot.",
        LONG_TEXT,
        f"{LONG_TEXT}. I will kill you!",
    ]
    scored = collect_by_id(
        score_toxicity(create_documents_df(spark, texts), ToxicityModel())
    )
    assert [scored[n].predicted for n in range(4)] == [0, 0, 0, 1]
    assert scored[3].worst_clause == "i will kill you"


def test_training_learns_new_insults_and_generalizes_to_unseen_forms(spark):
    texts = [
        f"{generate_text(n, 40)} {f'zorg{n}a gnarf' * (n % 5 == 0)} {generate_text(-n - 1, 20)}"
        for n in range(500)
    ]
    documents_df = create_documents_df(spark, texts)
    model = fit_toxicity_model(
        documents_df, documents_df.selectExpr("doc_id", "int(doc_id % 5 = 0) AS toxic")
    )
    assert {"gnarf", "zorg*"} <= set(model.insults)
    unseen_texts = [
        f"{generate_text('a', 50)} zorgle gnarf",
        f"{generate_text('b', 50)} you zorgette",
        generate_text("c", 50),
    ]
    scored = collect_by_id(
        score_toxicity(create_documents_df(spark, unseen_texts), model)
    )
    assert [scored[n].predicted for n in range(3)] == [1, 1, 0]


def test_training_keeps_rows_with_boilerplate_and_removes_near_duplicates(spark):
    texts = [
        f"{generate_text(n, 40)} {'gnarf' * (n % 5 == 0)}\n{generate_text('footer', 50)}"
        for n in range(500)
    ]
    texts += [
        f"{generate_text('copied', 150)} innocent gnarf {generate_text('on', 9)} {n}"
        for n in range(60)
    ]
    documents_df = create_documents_df(spark, texts)
    model = fit_toxicity_model(
        documents_df,
        documents_df.selectExpr("doc_id", "int(text LIKE '%gnarf%') AS toxic"),
    )
    assert "gnarf" in model.insults and "innocent" not in model.insults


def test_fitted_model_agrees_with_grammar_and_is_accurate_on_holdout(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.1")
    model = queries.train_toxicity_model(spark, dataset_dir)
    unambiguous_clauses = [
        clause for clause, weight in CLAUSE_SCORES.items() if not 0.3 < weight < 2
    ]
    scored = collect_by_id(
        score_toxicity(
            create_documents_df(spark, [*unambiguous_clauses, "You moron. You loser."]),
            model,
        )
    )
    for n, clause in enumerate(unambiguous_clauses):
        weights = [weight for weight, _ in model.matched_clauses(clause)]
        features = (
            sum(weights),
            max(weights, default=0),
            100 * sum(weights) / (clause.count(" ") + 200),
        )
        margin = math.sumprod(model.coefficients, [1, *map(math.log1p, features)])
        assert scored[n].score == pytest.approx(1 / (1 + math.exp(-margin)))
        assert scored[n].predicted == (CLAUSE_SCORES[clause] >= 2), clause
    assert scored[len(unambiguous_clauses)].worst_clause == "you moron"

    labels_df = queries.read_table(spark, dataset_dir, "labels").where(
        queries.held_out(4, 2)
    )
    holdout_df = score_toxicity(
        queries.read_table(spark, dataset_dir, "documents").join(labels_df, "doc_id"),
        model,
    )
    assert holdout_df.selectExpr("avg(int(predicted = toxic))").first()[0] > 0.98
