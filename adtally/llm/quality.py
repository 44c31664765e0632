"""Document quality filtering based on text statistics and distance from per-language reference distributions.

A language's reference holds its character class and most frequent word distributions, computed over the whole
corpus. To keep low-quality documents from skewing it, class proportions are medians across documents, and every
document has equal weight in the word frequencies. Documents are compared to references by Jensen-Shannon distance.
"""

import sys
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit, make_valid_utf8

from adtally.llm import ragged
from adtally.llm.runtime import (
    map_texts,
    checkpoint_to_storage,
    apply_arrow_udf,
    expand_struct,
)
from adtally.llm.words import Words
from adtally.operators.frames import aggregate, with_global_aggregate
from adtally.operators.ranking import top_per_group

SYMBOLS = b"#*$%&|<>"
PROSE_PUNCTUATION = ".,;:!?'\"()-¡¿«»‘’“”„…–—、。，！？"
CHARACTER_CLASSES = ("small letter", "capital", "digit", "space", "prose mark", "other")
NON_WORD_TOKEN = ""
REPEAT_WINDOW = 3
SHARE_DECIMALS = 4
DOCUMENT_WEIGHT = 10_000_000
QUALITY_RESULT_SCHEMA = """n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    base_failed boolean, kept boolean, char_distance double, word_distance double, nearest_lang string"""


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. For short documents, distance limits widen by ``noise_allowance`` times the sampling error."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.3
    max_word_distance: float = 0.3
    noise_allowance: float = 2.0
    min_chars_to_compare: int = 200
    min_words_to_compare: int = 50
    common_words: int = 16
    min_reference_docs: int = 10
    min_reference_share: float = 0.001


@dataclass(frozen=True)
class LanguageReference:
    """Character class and word distributions for one language. ``word_shares`` ends with a bin for all other words.

    ``words`` includes ``NON_WORD_TOKEN``, which represents numbers, symbols and any other non-alphabetic token.
    """

    lang: str
    class_shares: Sequence[float]
    words: Sequence[str]
    word_shares: Sequence[float]


def _classify_character(character: str) -> str:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return "capital" if category in ("Lu", "Lt") else "small letter"
    if character.isspace():
        return "space"
    return (
        "digit"
        if category[0] == "N"
        else "prose mark" if character in PROSE_PUNCTUATION else "other"
    )


@cache
def _build_character_class_lookup() -> np.ndarray:
    classes = map(_classify_character, map(chr, range(sys.maxunicode + 1)))
    return np.fromiter(map(CHARACTER_CLASSES.index, classes), np.uint8)


def _class_histograms(texts: pa.Array) -> np.ndarray:
    histograms = np.zeros((len(texts), len(CHARACTER_CLASSES)), np.int64)
    for histogram, text in zip(histograms, texts.fill_null("").to_pylist()):
        classes = _build_character_class_lookup().take(
            np.frombuffer(text.encode("utf-32-le"), np.uint32)
        )
        histogram += np.bincount(classes, minlength=len(CHARACTER_CLASSES))
    return histograms


def _normalize_words(words: Words) -> pa.Array:
    """Lowercase the vocabulary, strip surrounding punctuation, and map non-words to ``NON_WORD_TOKEN``."""
    terms = pc.utf8_trim(
        pc.utf8_lower(words.vocabulary.view(pa.string())), PROSE_PUNCTUATION
    )
    return pc.if_else(
        pc.match_substring_regex(terms, r"^[\pL\pM'’-]+$"), terms, NON_WORD_TOKEN
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    """For each text, count the words covered by n-grams that occur more than once in that text."""
    starts = np.flatnonzero(words.remaining >= REPEAT_WINDOW)
    ngram_ids = pd.factorize(
        words.texts[starts] << 32 | words.window_codes(REPEAT_WINDOW)[starts]
    )[0]
    repeated = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    return ragged.sum_by_sequence(
        ragged.coverage_mask(len(words), repeated, repeated + REPEAT_WINDOW),
        words.bounds,
    )


def _fails_base_rules(
    rules: QualityRules, n_words: np.ndarray, n_repeat_words: np.ndarray
) -> np.ndarray:
    return (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )


def _count_features(rules: QualityRules, docs: pa.RecordBatch) -> pa.RecordBatch:
    """Compute per-language word weights, and document counts by ``share`` of each character class and of non-words."""
    words = Words(docs["text"])
    is_valid = ~_fails_base_rules(rules, words.counts, _count_repeated_words(words)) & (
        words.counts > 0
    )
    normalized = _normalize_words(words)
    langs = docs["lang"].dictionary_encode()
    terms = normalized.dictionary_encode()
    lang_ids = langs.indices.to_numpy().astype(np.int64)

    word_mask = is_valid[words.texts]
    lang_term_keys = lang_ids[words.texts] << 32 | terms.indices.to_numpy()[words.codes]
    key_ids, unique_keys = pd.factorize(lang_term_keys[word_mask])
    weights = np.bincount(
        key_ids, DOCUMENT_WEIGHT // words.counts[words.texts[word_mask]]
    ).astype(np.int64)

    histograms = _class_histograms(docs["text"].filter(is_valid))
    n_non_words = ragged.sum_by_sequence(
        pc.equal(normalized, NON_WORD_TOKEN).to_numpy(False)[words.codes], words.bounds
    )[is_valid]
    shares = np.column_stack(
        [
            histograms / histograms.sum(axis=1, keepdims=True),
            n_non_words / words.counts[is_valid],
        ]
    )
    doc_indices, class_indices = np.indices(shares.shape).reshape(2, -1)
    rounded_shares = pa.array(shares.round(SHARE_DECIMALS).ravel())
    names = [
        terms.dictionary.take(unique_keys & 0xFFFFFFFF),
        pa.array([*CHARACTER_CLASSES, NON_WORD_TOKEN]).take(class_indices),
    ]
    return pa.record_batch(
        {
            "lang": langs.dictionary.take(
                np.concatenate([unique_keys >> 32, lang_ids[is_valid][doc_indices]])
            ),
            "name": pa.concat_arrays(names),
            "share": pa.concat_arrays(
                [pa.nulls(len(unique_keys), pa.float64()), rounded_shares]
            ),
            "n": np.concatenate([weights, np.ones_like(class_indices)]),
        }
    )


def _build_reference(
    lang: str, shares: dict[str, float], n_docs: int, weights: dict[str, int]
) -> LanguageReference:
    share_per_weight = (1 - shares[NON_WORD_TOKEN]) / max(
        n_docs * DOCUMENT_WEIGHT - weights.get(NON_WORD_TOKEN, 0), 1
    )
    top_shares = {
        word: weights[word] * share_per_weight for word in sorted(weights)
    } | {NON_WORD_TOKEN: shares[NON_WORD_TOKEN]}
    word_shares = [*top_shares.values(), max(1 - sum(top_shares.values()), 0)]
    return LanguageReference(
        lang,
        [shares[name] for name in CHARACTER_CLASSES],
        list(top_shares),
        word_shares,
    )


def fit_references(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> list[LanguageReference]:
    """Fit reference distributions on all documents that have a ``lang`` and pass the base rules.

    A language needs at least ``min_reference_docs`` documents and ``min_reference_share`` of the total, so at most
    ``1 / min_reference_share`` references are collected, regardless of the number of distinct labels.
    """
    labelled = docs.where("lang IS NOT NULL").selectExpr(
        "string(lang) AS lang", "make_valid_utf8(text) AS text"
    )
    features = map_texts(
        labelled,
        partial(_count_features, rules),
        "lang string, name string, share double, n bigint",
    )
    counts = checkpoint_to_storage(
        aggregate(features, ["lang", "name", "share"], "sum(n) AS n")
    )
    word_counts = counts.where("share IS NULL")
    class_counts = counts.where("share IS NOT NULL")

    medians = aggregate(
        class_counts,
        ["lang", "name"],
        "percentile(share, 0.5, n) AS share",
        "sum(n) AS n_docs",
    )
    languages = aggregate(
        medians,
        ["lang"],
        "map_from_entries(collect_list(struct(name, share))) AS shares",
        "max(n_docs) AS n_docs",
    )
    min_docs = greatest(
        lit(rules.min_reference_docs), rules.min_reference_share * col("all_docs")
    )
    languages = with_global_aggregate(languages, "all_docs", "sum(n_docs)").where(
        col("n_docs") >= min_docs
    )
    flagged_counts = word_counts.withColumn("is_word", col("name") != NON_WORD_TOKEN)
    top_words = top_per_group(
        flagged_counts, ["lang", "is_word"], ["n DESC", "name"], rules.common_words
    )
    word_weights = aggregate(
        top_words,
        ["lang"],
        "map_from_entries(collect_list(struct(name, n))) AS weights",
    )
    reference_rows = (
        languages.join(word_weights, "lang")
        .select("lang", "shares", "n_docs", "weights")
        .collect()
    )
    return [_build_reference(*row) for row in sorted(reference_rows)]


def jensen_shannon_distance(
    counts: np.ndarray, reference: Sequence[float]
) -> np.ndarray:
    """Return the distance from each row of ``counts`` to ``reference``: 0 for equal distributions, 1 for disjoint."""

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    p = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    q = np.divide(reference, sum(reference))
    return np.sqrt(np.maximum(entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2, 0))


def _word_distances(
    words: Words, references: Sequence[LanguageReference]
) -> list[np.ndarray]:
    vocabulary = pa.array(
        sorted({word for reference in references for word in reference.words}),
        pa.string(),
    )
    term_ids = (
        pc.index_in(_normalize_words(words), vocabulary)
        .fill_null(-1)
        .to_numpy()[words.codes]
    )
    doc_indices = words.texts[term_ids >= 0]
    term_ids = term_ids[term_ids >= 0]
    distances = []
    for reference in references:
        oov_bin = len(reference.words)
        bins = (
            pc.index_in(vocabulary, pa.array(reference.words))
            .fill_null(oov_bin)
            .to_numpy()[term_ids]
        )
        counts = np.bincount(
            doc_indices * (oov_bin + 1) + bins,
            minlength=len(words.counts) * (oov_bin + 1),
        ).reshape(-1, oov_bin + 1)
        counts[:, oov_bin] = words.counts - counts[:, :oov_bin].sum(axis=1)
        distances.append(jensen_shannon_distance(counts, reference.word_shares))
    return distances


def _exceeds_distance_threshold(
    distance: np.ndarray,
    threshold: float,
    n_bins: int,
    sample_size: np.ndarray,
    allowance: float,
) -> np.ndarray:
    """Allow for noise: a sample of the reference has expected squared distance (n_bins - 1) / (8 ln(2) sample_size)."""
    return distance**2 > threshold**2 + allowance * (n_bins - 1) / (
        8 * np.log(2) * np.maximum(sample_size, 1)
    )


def _evaluate_texts(
    rules: QualityRules,
    references: Sequence[LanguageReference],
    texts: pa.Array,
    langs: pa.Array,
) -> pa.Array:
    words = Words(texts)
    histograms = _class_histograms(texts)
    n_chars = histograms.sum(axis=1)
    n_repeat_words = _count_repeated_words(words)
    base_failed = _fails_base_rules(rules, words.counts, n_repeat_words)

    reference_langs = pa.array(
        [*(reference.lang for reference in references), None], pa.string()
    )
    sentinel = np.full(len(texts), np.inf)
    char_distances = np.array(
        [
            *(
                jensen_shannon_distance(histograms, ref.class_shares)
                for ref in references
            ),
            sentinel,
        ]
    )
    word_distances = np.array([*_word_distances(words, references), sentinel])
    char_distance = char_distances.min(axis=0)
    word_distance = word_distances.min(axis=0)
    has_char_distance = np.isfinite(char_distance) & (
        n_chars >= rules.min_chars_to_compare
    )
    has_word_distance = np.isfinite(word_distance) & (
        words.counts >= rules.min_words_to_compare
    )
    has_word_distance &= pc.is_in(langs, reference_langs).to_numpy(False)
    is_char_outlier = _exceeds_distance_threshold(
        char_distance,
        rules.max_char_distance,
        len(CHARACTER_CLASSES),
        n_chars,
        rules.noise_allowance,
    )
    is_word_outlier = _exceeds_distance_threshold(
        word_distance,
        rules.max_word_distance,
        rules.common_words + 2,
        words.counts,
        rules.noise_allowance,
    )

    text_bytes = texts.view(pa.binary()).fill_null(b"").to_pylist()
    n_spaces = np.diff(words.data_bounds) - ragged.sum_by_sequence(
        words.ends - words.starts, words.bounds
    )
    return ragged.to_struct(
        n_words=words.counts,
        word_chars=n_chars - n_spaces,
        n_symbols=np.array(
            [len(text) - len(text.translate(None, SYMBOLS)) for text in text_bytes],
            np.int64,
        ),
        n_dup_lines=np.fromiter(map(_count_duplicate_lines, text_bytes), np.int64),
        n_repeat_words=n_repeat_words,
        base_failed=base_failed,
        kept=~(
            base_failed
            | has_char_distance & is_char_outlier
            | has_word_distance & is_word_outlier
        ),
        char_distance=pa.array(char_distance, mask=~has_char_distance),
        word_distance=pa.array(word_distance, mask=~has_word_distance),
        nearest_lang=reference_langs.take(
            pa.array(word_distances.argmin(axis=0), mask=~has_word_distance)
        ),
    )


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    references: Sequence[LanguageReference] | None = None,
) -> DataFrame:
    """Add counts, distances and a ``kept`` flag to documents with ``text`` and ``lang`` columns.

    The counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank lines
    that duplicate an earlier line) and ``n_repeat_words`` (words covered by trigrams repeated within the text).
    ``base_failed`` flags too few words or too much repetition. Other documents are kept unless ``char_distance`` or
    ``word_distance`` exceeds its threshold. Both use the nearest reference, so a wrong or null ``lang`` is tolerated.
    If ``references`` is omitted, they are fitted on ``docs``.

    A distance is null and ignored if the text is too short or there are no references. The word distance is also null
    if ``lang`` names a language with no reference. Null text is treated as empty. Returns one row per input row and
    preserves the input columns, except that output columns replace any with the same name.
    """
    references = fit_references(docs, rules) if references is None else references
    inputs = make_valid_utf8("text"), col("lang").cast("string")
    return expand_struct(
        docs,
        apply_arrow_udf(
            partial(_evaluate_texts, rules, references), QUALITY_RESULT_SCHEMA, *inputs
        ),
    )
