"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

A lexicon maps the words of a clause to the word classes used by `toxicity_grammar`. Labelled documents, in any
language, extend the lexicon with insults and insult stems, and calibrate the mapping from a document's clause
weights to a probability.
"""

import re
from bisect import bisect_left
from collections.abc import Mapping
from math import log

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    explode,
    explode_outer,
    expr,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sort_array,
    transform,
    xxhash64,
)

from gridloom.llm.columns import (
    annotate,
    let,
    quoted_col,
    restore_original_columns,
    pack_original_columns,
)
from gridloom.llm.disguises import normalize_obfuscated_text
from gridloom.llm.fitting import fit_logistic, sigmoid
from gridloom.llm.sampling import sample_labelled_texts
from gridloom.llm.scratch import broadcast_model, stored, materialize_with_metric
from gridloom.llm.toxicity_grammar import SEED_WORDS, TRIGGERS, build_clause_grammar
from gridloom.operators.joins import skew_safe_join
from gridloom.storage import release

_CLAUSE = re.compile(r"[^.!?;\n。！？]+")
_OPEN_QUOTE = r'[„«]|(?<!\w)["“](?=\w)'
_CLOSE_QUOTE = '["“”»]'
_TOKEN = re.compile(
    rf"(?P<comma>,\s*+)?(?P<word>[^\W_]+)|(?P<open_quote>{_OPEN_QUOTE})|(?P<close_quote>{_CLOSE_QUOTE})"
)
_QUOTATION = re.compile(rf'(?:{_OPEN_QUOTE})[^"„“”«»\n]*+{_CLOSE_QUOTE}(?!\w)')
_STEM_LENGTHS = range(4, 9)
# Prior: one term in 10,000 is abusive, and an abusive term is 100 times more likely to appear in toxic text.
_PRIOR_ODDS = 1e-4
_RATE_RATIO = 100
_LEAST_STRENGTH = 0.2
# Coefficients used without labels: intercept, total clause weight, maximum clause weight, and weight per 100 words.
_DEFAULT_COEFFICIENTS = np.array([-4.0, 3.2, 0.5, 0.3])
# Added to the word count in the density feature, so that a weak match does not flag a short text as toxic.
_DENSITY_PADDING = 200
# Near-duplicate counts are estimated as the document frequency reached by this share of a sketch's shingles.
_SKETCH_SHINGLES, _COPIED_SHARE = 32, 0.75


class ToxicityModel:
    """The clause grammar and its lexicon. `insults` maps words and stems (ending in `*`) to a strength of up to 1."""

    def __init__(
        self,
        insults: Mapping[str, float] | None = None,
        coefficients: np.ndarray = _DEFAULT_COEFFICIENTS,
    ):
        self.insults = dict(insults or {})
        self.coefficients = coefficients
        self._grammar = build_clause_grammar()
        terms_by_strength = sorted(self.insults, key=self.insults.get)
        self._strengths = {
            normalize_obfuscated_text(term): self.insults[term]
            for term in terms_by_strength
        }
        self._seeds = {
            word: symbol
            for symbol, words in SEED_WORDS.items()
            for word in words.split()
        }
        self._triggers = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for term in (
            *self._strengths,
            *(word for word, symbol in self._seeds.items() if symbol in TRIGGERS),
        ):
            self._triggers.add_word(term.removesuffix("*"))
        self._triggers.make_automaton()

    def _read(self, token: re.Match) -> tuple[str, float]:
        """Return a token's class and strength. Labels can promote a slight to an insult, which needs no target."""
        word = token["word"]
        symbol = self._seeds.get(word, token.lastgroup)
        if symbol not in ("word", "slight"):
            return "addressee" if symbol == "person" and token["comma"] else symbol, 1.0
        terms = [
            word,
            *(f"{word[:length]}*" for length in _STEM_LENGTHS if length < len(word)),
        ]
        strength = max(self._strengths.get(term, 0.0) for term in terms)
        return ("insult", strength) if strength else (symbol, 1.0)

    def _may_match(self, text: str) -> bool:
        return next(self._triggers.iter(text), None) is not None

    def _weight(self, clause: str, starts_in_quote: bool) -> float:
        tokens = [("open_quote", 1.0)] * starts_in_quote
        tokens += map(self._read, _TOKEN.finditer(re.sub("n['’]t", " not", clause)))
        arcs = self._grammar.transduce(symbol for symbol, _ in tokens)
        return sum(
            arc[1] * strength
            for arc, (_, strength) in zip(arcs, tokens)
            if arc[0] == "attack"
        )

    def matched_clauses(self, text: str) -> list[tuple[float, str]]:
        """Return the weight and normalised text of each clause in which the grammar finds an attack.

        A quotation may span several clauses, provided it is closed on the same line.
        """
        text, matches = normalize_obfuscated_text(text), []
        if not self._may_match(text):
            return matches
        quote_boundaries = [
            offset
            for quotation in _QUOTATION.finditer(text)
            for offset in quotation.span()
        ]
        for clause in _CLAUSE.finditer(text):
            if self._may_match(clause[0]):
                weight = self._weight(
                    clause[0], bisect_left(quote_boundaries, clause.start()) % 2 == 1
                )
                if weight:
                    matches.append((weight, clause[0].strip()))
        return matches

    def evidence(
        self, texts: list[bytes]
    ) -> tuple[np.ndarray, list[int], list[str | None]]:
        """Return the feature vector, matched clause count and highest-weight clause for each text."""
        clauses = [
            self.matched_clauses(text.decode(errors="replace")) for text in texts
        ]
        total_weights = np.array(
            [sum(weight for weight, _ in matches) for matches in clauses], float
        )
        max_weights, worst_clauses = zip(
            *(max(matches, default=(0.0, None)) for matches in clauses)
        )
        densities = (
            100
            * total_weights
            / [text.count(b" ") + _DENSITY_PADDING for text in texts]
        )
        features = np.column_stack(
            [np.ones(len(texts)), *np.log1p([total_weights, max_weights, densities])]
        )
        return features, [len(matches) for matches in clauses], list(worst_clauses)


def _words() -> Column:
    return regexp_extract_all(lower("text"), lit(r"[\p{L}\p{N}]+"), 0)


def _add_sample_weights(sample: DataFrame) -> DataFrame:
    """Add a `weight` to each row. Near-duplicates share one row's weight, or all their words would look predictive."""

    def build_sketch(words: Column) -> Column:
        shingles = array_distinct(
            transform(words, lambda _, i: xxhash64(F.slice(words, i + 1, 3)))
        )
        return F.slice(sort_array(shingles), 1, _SKETCH_SHINGLES)

    doc_shingles = stored(
        sample.select(
            "id", "label", explode_outer(let(_words(), build_sketch)).alias("shingle")
        )
    )
    with_counts = skew_safe_join(
        doc_shingles,
        doc_shingles.groupBy("label", "shingle").count(),
        ["label", "shingle"],
        "left",
    )
    n_copies = f"percentile_disc({1 - _COPIED_SHARE}) WITHIN GROUP (ORDER BY coalesce(count, 1))"
    # Round up to a multiple of 2**-20 so that floating-point sums are exact in any order.
    weights = stored(
        with_counts.groupBy("id", "label").agg(
            expr(f"ceil(1048576 / {n_copies}) / 1048576D AS weight")
        )
    )
    release(doc_shingles)
    weighted = sample.join(broadcast(weights), ["id", "label"])
    return weighted.select(
        "label",
        "text",
        "weight",
        (pmod(xxhash64("id"), lit(4)) == 0).alias("calibrating"),
    )


def _learn_insult_lexicon(
    term_counts: DataFrame, toxic_share: float
) -> dict[str, float]:
    """Return the strength of each term that is likely abusive, given its `toxic` and `clean` document counts."""
    stem_lengths = array(*map(lit, _STEM_LENGTHS))
    stem_counts = (
        term_counts.withColumn("length", explode(stem_lengths))
        .where("length < length(term)")
        .groupBy(expr("concat(left(term, length), '*') AS term"))
        .agg(
            F.sum("toxic").alias("toxic"),
            F.sum("clean").alias("clean"),
            F.max("toxic").alias("commonest"),
        )
        .where("toxic >= 2 * commonest")
        .drop("commonest")
    )
    toxic_share_if_abusive = (
        _RATE_RATIO * toxic_share / (_RATE_RATIO * toxic_share + 1 - toxic_share)
    )
    log_odds = (
        log(_PRIOR_ODDS)
        + col("toxic") * log(toxic_share_if_abusive / toxic_share)
        + col("clean") * log((1 - toxic_share_if_abusive) / (1 - toxic_share))
    )
    scored_terms = term_counts.union(stem_counts).select(
        "term", log_odds.alias("log_odds")
    )
    abusive_terms = scored_terms.where(
        col("log_odds") >= log(_LEAST_STRENGTH / (1 - _LEAST_STRENGTH))
    )
    return {
        term: float(sigmoid(logit)) for term, logit in sorted(abusive_terms.collect())
    }


def _fit_from_sample(
    sample: DataFrame, term_counts: DataFrame, toxic_share: float, label_counts: dict
) -> ToxicityModel:
    train_lexicon = _learn_insult_lexicon(
        term_counts.selectExpr("term", "early_1 AS toxic", "early_0 AS clean"),
        toxic_share,
    )
    initial_model = broadcast_model(sample.sparkSession, ToxicityModel(train_lexicon))

    def extract_features(texts: list[bytes]) -> dict:
        return {"features": initial_model.value.evidence(texts)[0].tolist()}

    rows = annotate(
        sample.where("calibrating"), "text", "features array<double>", extract_features
    )
    rows = sorted(rows.select("label", "weight", "features").collect())
    labels = np.array([row.label for row in rows], int)
    weights = np.array([row.weight for row in rows])
    features = np.array([row.features for row in rows]).reshape(
        -1, len(_DEFAULT_COEFFICIENTS)
    )
    # The sample over-represents the minority class, so reweight it to the overall label distribution.
    weights *= (
        np.array([label_counts[0], label_counts[1]])[labels]
        / np.bincount(labels)[labels]
        * len(labels)
        / sum(label_counts.values())
    )
    coefficients = fit_logistic(
        features, labels, weights, _DEFAULT_COEFFICIENTS, ridge=1.0
    )
    return ToxicityModel(
        _learn_insult_lexicon(
            term_counts.select("term", "toxic", "clean"), toxic_share
        ),
        coefficients,
    )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    label_column: str = "toxic",
    id_column: str = "doc_id",
    text_column: str = "text",
    max_training_rows: int = 20_000,
) -> ToxicityModel:
    """Fit the insult lexicon and the calibration on at most `max_training_rows` labelled documents.

    The calibration is fitted on a 25% holdout, using a lexicon learned from the other 75%, so that it reflects how
    the lexicon performs on unseen text. Labels other than 0 and 1 are ignored. The default model is returned
    unless both labels occur on texts that contain words.
    """
    labels = labels.select(
        quoted_col(id_column), quoted_col(label_column).cast("int").alias(label_column)
    )
    labels = labels.where(quoted_col(label_column).isin(0, 1))
    sample, label_counts = sample_labelled_texts(
        documents, labels, label_column, id_column, text_column, max_training_rows
    )
    sample = _add_sample_weights(stored(sample))

    terms = sample.select(
        "label",
        "calibrating",
        "weight",
        explode(array_distinct(_words())).alias("term"),
    )
    term_counts, (n_toxic, n_clean) = materialize_with_metric(
        terms.groupBy("term").agg(
            *(
                expr(f"sum(if(label = {label}, weight, 0)) AS {name}")
                for name, label in (("toxic", 1), ("clean", 0))
            ),
            *(
                expr(
                    f"sum(if(label = {label} AND NOT calibrating, weight, 0)) AS early_{label}"
                )
                for label in (1, 0)
            ),
        ),
        "struct(sum(toxic), sum(clean))",
    )
    model = (
        _fit_from_sample(
            sample, term_counts, n_toxic / (n_toxic + n_clean), label_counts
        )
        if n_toxic and n_clean
        else ToxicityModel()
    )
    for df in (sample, term_counts):
        release(df)
    return model


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    *,
    text_column: str = "text",
    threshold: float = 0.3,
) -> DataFrame:
    """Append `score` (0 to 1), `predicted` (1 if `score >= threshold`), `n_clauses` (match count) and `worst_clause`.

    Every clause of the full text is scored; ties for the worst clause go to the last in sort order. A null or empty
    text gets the same score as any text without a match, and a null `worst_clause`. All rows are kept, including
    duplicates, an empty DataFrame stays empty, and an input column with the same name as an output is replaced.
    """
    model_broadcast = broadcast_model(documents.sparkSession, model)

    def score_batch(texts: list[bytes]) -> dict:
        features, n_clauses, worst_clauses = model_broadcast.value.evidence(texts)
        scores = sigmoid(features @ model_broadcast.value.coefficients)
        predicted = (scores >= threshold).astype(np.int32)
        return {
            "score": scores,
            "predicted": predicted,
            "n_clauses": n_clauses,
            "worst_clause": worst_clauses,
        }

    output_schema = "score double, predicted int, n_clauses long, worst_clause string"
    return annotate(documents, text_column, output_schema, score_batch)


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    *,
    text_column: str = "text",
    threshold: float = 0.3,
) -> DataFrame:
    """Drop the rows that `score_toxicity` predicts to be toxic, leaving the input columns unchanged."""
    scored = score_toxicity(
        pack_original_columns(documents, text_column), model, threshold=threshold
    )
    return restore_original_columns(scored.where("predicted = 0"), documents)
