"""Replace PII with keyed, format-preserving pseudonyms.

For a given key, the mapping is deterministic and one-to-one within each PII type. Documents that mention the same
card, address or date therefore remain linkable, with no lookup table or shuffle. Card numbers still pass the Luhn
check and dates remain valid. Anyone with the key can restore the original values.

This is pseudonymization: it does not hide value frequencies, and it is not a certified cipher.
"""

import hashlib
from collections.abc import Callable, Sequence
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bayledger.llm import feistel
from bayledger.llm.corpus import evaluate_once, spare_name
from bayledger.llm.pii_formats import FORMATS, PII_PREFILTER_REGEX, PiiFormat


def _generate_pseudonym(
    match: Column, key: str, formats: Sequence[PiiFormat], inverse: bool
) -> Column:
    """Return a struct of ``kind`` and ``pseudonym`` for the matched text, or null if it fails validation."""

    def index_if_valid(index: int, fmt: PiiFormat) -> Column:
        return F.when(
            match.rlike(f"^(?:{fmt.pattern})$"), F.when(fmt.is_valid(match), index)
        )

    def build_replacement(format_index: Column) -> Column:
        def select_by_format(build_expr: Callable[[PiiFormat], Column]) -> Column:
            return F.coalesce(
                *(
                    F.when(format_index == i, build_expr(fmt))
                    for i, fmt in enumerate(formats)
                )
            )

        kind = F.lit([fmt.name for fmt in formats])[format_index]
        permuted = evaluate_once(
            select_by_format(lambda fmt: fmt.cells(match)),
            lambda cells: feistel.permute(cells, key, kind, inverse),
        )
        pseudonym = evaluate_once(
            permuted,
            lambda values: select_by_format(lambda fmt: fmt.write(match, values)),
        )
        return F.when(
            format_index.isNotNull(),
            F.struct(kind.alias("kind"), pseudonym.alias("pseudonym")),
        )

    return evaluate_once(
        F.coalesce(*starmap(index_if_valid, enumerate(formats))), build_replacement
    )


def _replace_pii(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat], inverse: bool
) -> DataFrame:
    if not key:
        raise ValueError("the key must not be empty")
    key_digest = hashlib.sha256(key.encode()).hexdigest()
    pattern = "|".join(fmt.pattern for fmt in formats)
    text = F.col("text")
    matches_col = spare_name("found")
    pseudonyms_col = spare_name("replaced")
    matches = F.when(
        text.rlike(PII_PREFILTER_REGEX), F.regexp_extract_all(text, F.lit(pattern), 0)
    ).otherwise(F.array())
    replacements = F.zip_with(
        matches_col, pseudonyms_col, lambda old, new: F.coalesce(new["pseudonym"], old)
    )
    rewritten = F.concat_ws(
        "",
        F.zip_with(
            F.split(text, pattern),
            replacements,
            lambda segment, new: F.concat_ws("", segment, new),
        ),
    )
    return (
        docs.withColumn(matches_col, matches)
        .withColumn(
            pseudonyms_col,
            F.transform(
                matches_col,
                lambda match: _generate_pseudonym(match, key_digest, formats, inverse),
            ),
        )
        .withColumns(
            {
                "text": F.when(F.size(matches_col) > 0, rewritten).otherwise(text),
                "pii": F.array_compact(pseudonyms_col),
            }
        )
        .drop(matches_col, pseudonyms_col)
    )


def pseudonymize(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Replace PII in ``text`` and add ``pii``, an ordered array of each replacement's ``kind`` and ``pseudonym``.

    Pseudonyms preserve length, so text offsets remain valid. Matches that fail validation, such as a card number with
    a wrong check digit, are unchanged. Null and empty texts are unchanged and get an empty ``pii``. Rows are processed
    independently, regardless of ids or duplicates. The key's hash appears in the query plan, so protect event logs as
    you would the key.
    """
    return _replace_pii(docs, key, formats, inverse=False)


def restore(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Reverse ``pseudonymize``, given the same key and formats."""
    return _replace_pii(docs, key, formats, inverse=True).drop("pii")
