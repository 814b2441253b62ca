"""Normalise texts to templates by replacing numbers, units and names with typed placeholders.

Tokens are runs of letters, single ideographs, and numbers such as `1,250.5`. Case, punctuation, symbols and whitespace
are ignored, and text is NFKC-normalised. A name is a run of capitalised words, excluding common words that are
capitalised only because they start a sentence.
"""

import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np

from shopgrade.llm.words import (
    CharClass,
    character_tables,
    code_points,
    hash_spans,
    mix64,
)

# Spelled-out numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
"""

# Words treated as units when they follow a number: length, mass, volume, time, speed, currency and others.
UNIT_WORDS = """
    mm cm m km millimeter millimeters millimetre millimetres centimeter centimeters centimetre centimetres meter meters
    metre metres kilometer kilometers kilometre kilometres inch inches ft foot feet yard yards mi mile miles
    mg g kg milligram milligrams gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons tonne tonnes
    ml l milliliter milliliters liter liters litre litres cup cups pint pints quart quarts gallon gallons
    ms s sec second seconds min minute minutes h hr hrs hour hours day days week weeks month months year years
    mph kph knot knots
    cent cents dollar dollars euro euros peso pesos yen rupee rupees usd eur gbp
    percent degree degrees watt watts kw kwh volt volts joule joules calorie calories byte bytes kb mb gb tb
"""

# Gendered pronouns, which can change when a name is substituted.
PRONOUNS = "he she him her his hers himself herself"

# Common sentence starters that are not names: question words, other function words, and instruction verbs.
SENTENCE_START_WORDS = """
    how what when where which who whom whose why
    an the this that these those each every all any both either neither no none some many much most more few several
    it its we our you your they their my there here
    and but or nor so yet if unless because since although though while whether then than thus therefore however
    about above after against among as at before below between by during for from in into of on over through to under
    until with without not also too very only just now first next last finally again today yesterday tomorrow yes
    is are was were be been am has have had do does did can could shall should would might must
    add answer assume calculate choose classify compare complete compute consider convert count define describe
    determine divide estimate evaluate explain express factor find give given identify let list multiply name please
    prove rewrite round select show simplify solve sort state subtract summarize suppose translate use write
"""

# Characters that end a sentence or delimit a quotation.
SENTENCE_PUNCTUATION = '.!?:;"“”。'

LINE_BREAK, SENTENCE_BREAK = 1, 2

_NUMBER = 1
_UNIT = 2
_NAME = 3
_PRONOUN = 4
_OPENING = 5
_DIGITS, _LETTERS = 1, 2
_IDEOGRAPH_RANGE = range(0x2E80, 0xA000)


class TokenizedTexts(NamedTuple):
    """A batch of tokenized texts, stored as flat arrays with per-text offsets in `bounds`.

    `symbols` holds the hash of each token or placeholder, and `fillers` the hash of each slot's value (0 otherwise).
    `breaks` holds the strongest break before each token (0 if none), plus a trailing entry for the end of the batch.
    Text boundaries count as sentence breaks.
    """

    symbols: np.ndarray
    fillers: np.ndarray
    bounds: np.ndarray
    breaks: np.ndarray
    is_capitalised: np.ndarray


class _Tokens(NamedTuple):
    hashes: np.ndarray
    bounds: np.ndarray
    is_numeral: np.ndarray
    is_capitalised: np.ndarray
    adjoins_previous: np.ndarray
    breaks: np.ndarray


def _tokenize(texts: list[str]) -> _Tokens:
    chars, bounds = code_points(
        [unicodedata.normalize("NFKC", text).replace("ß", "ss") for text in texts]
    )
    class_table, lowercase_table = character_tables()
    classes = class_table[chars]
    is_digit = classes == CharClass.DIGIT
    is_digit[1:-1] |= (
        is_digit[:-2]
        & is_digit[2:]
        & ((classes == CharClass.PERIOD) | (classes == CharClass.COMMA))[1:-1]
    )
    run_types = (
        is_digit.view(np.uint8) * _DIGITS
        + (classes >= CharClass.LOWER).view(np.uint8) * _LETTERS
    )
    is_ideograph = (chars >= _IDEOGRAPH_RANGE.start) & (chars < _IDEOGRAPH_RANGE.stop)
    run_starts = np.flatnonzero(
        np.append(
            True,
            (run_types[1:] != run_types[:-1]) | is_ideograph[1:] | is_ideograph[:-1],
        )
    )
    token_runs = np.flatnonzero(run_types[run_starts])
    starts = run_starts[token_runs]
    ends = run_starts[token_runs + 1]
    token_bounds = np.searchsorted(starts, bounds)

    is_adjacent = np.zeros(len(starts) + 1, bool)
    separators = chars[ends[:-1]]
    is_adjacent[1:-1] = (starts[1:] == ends[:-1] + 1) & (
        (separators == ord(" ")) | (separators == ord("-"))
    )
    is_adjacent[token_bounds] = False
    is_capitalised = (classes[starts] == CharClass.UPPER) & (
        classes[starts + 1] == CharClass.LOWER
    )
    hashes = hash_spans(lowercase_table[chars], starts, ends)
    delimiters = np.flatnonzero((run_types == 0) & (classes != CharClass.SPACE))
    breaks = np.zeros(len(starts) + 1, np.uint8)
    breaks[
        np.searchsorted(starts, delimiters[classes[delimiters] == CharClass.NEWLINE])
    ] = LINE_BREAK
    breaks[
        np.searchsorted(
            starts,
            delimiters[
                np.isin(chars[delimiters], list(map(ord, SENTENCE_PUNCTUATION)))
            ],
        )
    ] = SENTENCE_BREAK
    breaks[token_bounds] = SENTENCE_BREAK
    return _Tokens(
        hashes, token_bounds, is_digit[starts], is_capitalised, is_adjacent[:-1], breaks
    )


@cache
def _build_lexicon() -> tuple[np.ndarray, np.ndarray]:
    """Build collision-free lookup tables of lexicon word hashes and roles, indexed by hash modulo table size."""
    words_by_role = {
        _NUMBER: NUMBER_WORDS,
        _UNIT: UNIT_WORDS,
        _PRONOUN: PRONOUNS,
        _OPENING: SENTENCE_START_WORDS,
    }
    words = _tokenize(list(words_by_role.values()))
    table_size = 2**12
    while len(set(words.hashes % table_size)) < len(set(words.hashes)):
        table_size *= 2
    hashes = np.zeros(table_size, np.uint64)
    roles = np.zeros(table_size, np.uint8)
    hashes[words.hashes % table_size] = words.hashes
    roles[words.hashes % table_size] = np.repeat(
        list(words_by_role), np.diff(words.bounds)
    )
    return hashes, roles


def tokenize_literal_and_template(
    texts: list[str],
) -> tuple[TokenizedTexts, TokenizedTexts]:
    """Return the literal tokenization of the texts, which has no slots, and the template tokenization.

    Adjacent names, and adjacent number words, are merged into one slot so that `Mary Ann` can match `Tom`.
    """
    hashes, bounds, is_numeral, is_capitalised, is_adjacent, breaks = _tokenize(texts)
    lexicon_hashes, lexicon_roles = _build_lexicon()
    buckets = hashes.view(np.int64) & (len(lexicon_hashes) - 1)
    word_roles = lexicon_roles[buckets] * (lexicon_hashes[buckets] == hashes)

    is_number = is_numeral | (word_roles == _NUMBER)
    follows_number = np.append(False, is_number)
    follows_number[bounds] = False
    roles = (is_capitalised & (word_roles != _OPENING)).view(np.uint8) * _NAME
    roles[word_roles == _PRONOUN] = _PRONOUN
    roles[is_number] = _NUMBER
    roles[(word_roles == _UNIT) & follows_number[:-1]] = _UNIT

    is_mergeable = (roles == _NAME) | (word_roles == _NUMBER)
    group_starts = np.flatnonzero(
        ~(is_adjacent & is_mergeable & (roles == np.roll(roles, 1)))
    )
    roles = roles[group_starts]
    group_hashes = np.add.reduceat(hashes, group_starts)
    placeholders = mix64(np.arange(_PRONOUN + 1, dtype=np.uint64))
    template = TokenizedTexts(
        np.where(roles > 0, placeholders[roles], group_hashes),
        group_hashes * ((roles > 0) & (roles != _PRONOUN)),
        np.searchsorted(group_starts, bounds),
        np.append(breaks[group_starts], breaks[-1]),
        is_capitalised[group_starts],
    )
    return (
        TokenizedTexts(hashes, np.zeros_like(hashes), bounds, breaks, is_capitalised),
        template,
    )
