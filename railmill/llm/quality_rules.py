"""Filter documents with weighted quality rules, so one failed rule need not reject a document.

The rules are based on those published for the Gopher and C4 corpora. Each rule votes or abstains.
The label model estimates their accuracies from the whole corpus, and its posterior determines
which documents are kept.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railmill.llm.label_model import LabelModel, fit_label_model, vote
from railmill.llm.text_measures import text_measures
from railmill.sources.scratch import materialise

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

Rules = Mapping[str, Column] | None


def default_rules() -> dict[str, Column]:
    """Return the rules by name, as votes on the columns of :mod:`railmill.llm.text_measures`."""

    def ratio(numerator: str, denominator: str = "n_words") -> Column:
        return F.try_divide(numerator, denominator)

    letter_ratio = ratio("n_letters", "word_chars")
    stop_word_ratio = ratio("n_stop_words")
    type_token_ratio = ratio("n_distinct_words")
    sentences_per_word = ratio("n_sentences")
    # Vocabulary grows sublinearly with length, so long texts are allowed a lower type-token ratio.
    has_low_diversity = (type_token_ratio < 0.3) & (
        F.col("n_distinct_words") < 5 * F.sqrt("n_words")
    )
    return {
        "symbols": vote(bad=ratio("n_symbols") > 0.1),
        "word_length": vote(bad=~ratio("word_chars").between(3, 10)),
        "letters": vote(bad=letter_ratio < 0.8, good=letter_ratio >= 0.92),
        "letterless_words": vote(bad=ratio("n_letterless_words") > 0.2),
        "shouting": vote(bad=ratio("n_capitals", "n_letters") > 0.5),
        "stuttering": vote(bad=ratio("n_stutters") > 0.3),
        "stop_words": vote(
            bad=(stop_word_ratio < 0.08) & (F.col("n_words") >= 50),
            good=stop_word_ratio >= 0.15,
        ),
        "top_word": vote(bad=(ratio("n_top_word") > 0.2) & (F.col("n_top_word") >= 10)),
        "variety": vote(bad=has_low_diversity),
        "repeated_lines": vote(bad=ratio("n_dup_lines", "n_lines") > 0.3),
        "repeated_passages": vote(bad=ratio("n_repeat_words") > 0.3),
        "open_lines": vote(bad=ratio("n_closed_lines", "n_lines") < 0.5),
        "sentence_length": vote(bad=~sentences_per_word.between(0.01, 0.4)),
    }


def judge_quality(
    docs: DataFrame, rules: Rules = None, min_probability: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, measures, ``base_failed``, ``kept`` and ``quality_probability`` per row.

    A text always fails if it has fewer than 20 words or over 30% of them are in repeated passages.
    Otherwise it is kept if its quality probability is at least ``min_probability``. Null and empty
    texts have no words and fail. Duplicate rows are each scored and each contribute to the model.
    """
    measures, model = fit_rule_model(docs, rules)
    return measures.withColumns(_quality_columns(model, min_probability))


def drop_low_quality(
    docs: DataFrame, rules: Rules = None, min_probability: float = 0.5
) -> DataFrame:
    """Return the input rows that pass :func:`judge_quality`, unchanged.

    Measures are computed twice, once to fit the model and once to apply it, to avoid persisting or
    shuffling the texts in between.
    """
    measures = _with_measures(docs, F.struct("*").alias("row"))
    model = fit_label_model(measures, rules or default_rules())
    return measures.filter(_quality_columns(model, min_probability)["kept"]).select(
        "row.*"
    )


def fit_rule_model(
    docs: DataFrame, rules: Rules = None
) -> tuple[DataFrame, LabelModel]:
    """Return a materialised table of ``doc_id`` and measures, and the label model fitted on it."""
    measures = materialise(_with_measures(docs, F.col("doc_id")))
    return measures, fit_label_model(measures, rules or default_rules())


def _with_measures(docs: DataFrame, passthrough_col: Column) -> DataFrame:
    df = docs.select(passthrough_col, text_measures().alias("measures"))
    return df.select(df.columns[0], "measures.*")


def _quality_columns(model: LabelModel, min_probability: float) -> dict[str, Column]:
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    probability = model.posterior()
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    return {
        "base_failed": base_failed,
        "kept": ~base_failed & (probability >= min_probability),
        "quality_probability": probability,
    }
