"""Text templates: case-folded tokens without punctuation, with typed slots for numbers, names and units."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from embergrid.llm.arrays import (
    mark_run_starts,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from embergrid.llm.words import split_words, hash_strings

LITERAL, NUMBER, NAME, UNIT = range(4)
VERBATIM, BY_TOKEN, BY_PHRASE = VIEWS = range(3)

# English number words.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
    dozen""".split()
# Units of length, mass, volume, time, currency and more. `UNIT_NOUNS` also match with a plural "s".
UNIT_SYMBOLS = """mm cm m km ft foot feet inch inches yd mi mg g kg oz lb lbs ml l ms min mins h hr hrs mph kph
    $ € £ ¥ usd eur gbp yen % percent ° celsius fahrenheit kb mb gb kw kwh""".split()
UNIT_NOUNS = """millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile acre hectare
    milligram gram kilogram ton tonne ounce pound milliliter millilitre liter litre cup pint quart gallon
    second minute hour day week month year cent dollar euro degree watt volt joule newton calorie""".split()
# Common English sentence openers that should not be classified as names when capitalised.
COMMON_OPENERS = """a after all an and are as at but by calculate can compute do does each find for from given he her
    his how i if in is it its of on she so solve suppose that the then there they this to was we what when where which
    who why with you""".split()

_SYMBOLS = "$€£¥%°"
_TOKEN_PATTERN = rf"\pN+(?:[.,]\pN+)*|[\pL\pM]+|[{_SYMBOLS}]"
_PLACEHOLDER_HASHES = mix64(np.arange(1, 5, dtype=np.uint64))
_IS_PHRASE_TERMINATOR = np.isin(np.arange(256), list(b',.;:!?)]"'))


@dataclass(frozen=True)
class Templates:
    """A tokenized batch of texts, storing each token's case-folded hash and its kind.

    The tokens of text j are in the range `first[j]:first[j + 1]`.
    """

    values: np.ndarray
    kinds: np.ndarray
    first: np.ndarray

    def canonical(self) -> np.ndarray:
        """Return the token hashes with each slot replaced by the placeholder for its kind."""
        return np.where(
            self.kinds == LITERAL, self.values, _PLACEHOLDER_HASHES[self.kinds]
        )


def build_template_views(texts: pa.Array) -> tuple[Templates, Templates, Templates]:
    """Tokenize texts into numbers, words and unit symbols. Capitalised words count as names. Nulls have no tokens.

    Returns the three `VIEWS`: no slots, one slot per token, and one per phrase such as "Mary Jane" or "twenty-five".
    The token view is still needed because phrases can merge incorrectly, for example when a heading is followed by
    a question that starts with a name, or when punctuation is missing.
    """
    words = split_words(texts)
    codes, distinct_words = words.vocabulary()
    word_tokens = split_words(_separate_tokens(pc.ascii_rtrim(distinct_words, " ,.")))
    token_codes, distinct_tokens = word_tokens.vocabulary()
    values, kinds = _classify_tokens(pc.ascii_rtrim(distinct_tokens, " "))
    counts = word_tokens.counts[codes]
    tokens = token_codes[concat_ranges(word_tokens.first[codes], counts)]
    word_starts = lengths_to_offsets(counts)
    by_token = Templates(values[tokens], kinds[tokens], word_starts[words.first])
    verbatim = Templates(
        by_token.values, np.full_like(by_token.kinds, LITERAL), by_token.first
    )
    last_bytes = words.data[words.bounds[1:] - 2]
    return (
        verbatim,
        by_token,
        _merge_adjacent_slots(
            by_token, word_starts[1:][_IS_PHRASE_TERMINATOR[last_bytes]]
        ),
    )


def _merge_adjacent_slots(
    templates: Templates, phrase_boundaries: np.ndarray
) -> Templates:
    """Merge adjacent names into one slot, and adjacent numbers and units into a number slot and then a unit slot.

    For example, "$5" is normalised to "5 $".
    """
    is_unit = templates.kinds == UNIT
    is_start = np.append(
        mark_run_starts(np.where(is_unit, NUMBER, templates.kinds))
        | (templates.kinds == LITERAL),
        True,
    )
    is_start[phrase_boundaries] = is_start[templates.first] = True
    slot_ids = 2 * np.cumsum(is_start[:-1]) + is_unit
    order = np.argsort(slot_ids, kind="stable")
    starts = np.flatnonzero(mark_run_starts(slot_ids[order]))
    values = np.add.reduceat(templates.values[order], starts)
    return Templates(
        values, templates.kinds[order[starts]], np.searchsorted(starts, templates.first)
    )


def _separate_tokens(words: pa.Array) -> pa.Array:
    """Space-separate each word's tokens and drop other characters. Most words are alphabetic and skip the regex."""
    needs_regex = pc.invert(pc.utf8_is_alpha(words))
    separated = pc.replace_substring_regex(
        words.filter(needs_regex), f"({_TOKEN_PATTERN})|.", r"\1 "
    )
    return pc.replace_with_mask(words, needs_regex, separated)


def _classify_tokens(tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    casefolded = pc.replace_substring(pc.utf8_lower(tokens), "ß", "ss")

    def is_in(terms: list[str]) -> pa.Array:
        return pc.is_in(casefolded, pa.array(terms, casefolded.type))

    masks = {
        NUMBER: pc.or_(
            pc.utf8_is_numeric(pc.utf8_slice_codeunits(tokens, 0, 1)),
            is_in(NUMBER_WORDS),
        ),
        UNIT: is_in([*UNIT_SYMBOLS, *UNIT_NOUNS, *(f"{noun}s" for noun in UNIT_NOUNS)]),
        NAME: pc.and_not(pc.utf8_is_title(tokens), is_in(COMMON_OPENERS)),
    }
    kinds = np.select(
        [mask.to_numpy(zero_copy_only=False) for mask in masks.values()],
        list(masks),
        LITERAL,
    )
    return hash_strings(casefolded), kinds.astype(np.int8)
