"""Normalise texts to templates: case-folded tokens without punctuation, and typed slots for numbers, names and units."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cellmeter.llm.kernels.hashing import hash_bytes, mix64
from cellmeter.llm.kernels.texts import NEWLINE, TextBuffer

WORD, NUMBER, NAME, UNIT = range(4)

# Spelled-out English numbers.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion"""

# Words treated as units when they follow a number: length, mass, volume, time, speed, currency and others.
UNIT_WORDS = """mm cm m km meter meters metre metres centimeter centimeters kilometer kilometers kilometre kilometres
inch inches ft foot feet yard yards mile miles mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound
pounds ton tons tonne tonnes ml l liter liters litre litres cup cups pint pints gallon gallons ms s sec second
seconds min minute minutes h hr hour hours day days week weeks month months year years mph kph cent cents dollar
dollars euro euros yen rupee rupees usd eur gbp percent degree degrees kb mb gb tb watt watts kw volt volts"""

# Common English sentence openers, which are not treated as names when capitalised.
SENTENCE_OPENERS = """a after all an and are as at before but by can did do does each every find for from given he her
his how i if in is it its let my no not of on or our she so some suppose that the their then there these they this
those to was we were what when where which while who why will with you your"""

_GAP, _LETTER, _DIGIT, _IDEOGRAPH = range(4)


class Tokens(NamedTuple):
    """Token hashes (``values``), token types (``kinds``) and per-text offsets (``bounds``) for a batch of texts."""

    values: np.ndarray
    kinds: np.ndarray
    bounds: np.ndarray

    def template(self) -> np.ndarray:
        """Return the token hashes with each slot replaced by the placeholder for its type."""
        return np.where(
            self.kinds == WORD,
            self.values,
            mix64(np.arange(4, dtype=np.uint64)).take(self.kinds),
        )


class Canonicaliser:
    """Splits texts into runs of letters, numbers and single ideographs.

    A word is a name if it starts with an uppercase then a lowercase letter and is not a common sentence opener.
    """

    def __init__(self):
        chars = [unicodedata.normalize("NFKC", chr(code)) for code in range(1 << 16)]
        chars = [
            char if len(char) == 1 and ord(char) < 1 << 16 else chr(code)
            for code, char in enumerate(chars)
        ]
        self._folded = np.array([ord(char.casefold()[0]) for char in chars], np.uint16)
        self._is_capital = np.array([char.isupper() for char in chars])
        self._classes = np.array(
            [_classify_character(char) for char in chars], np.uint8
        )
        self._numbers, self._units, self._openers = (
            pa.array(self._split(_to_code_units(words))[0])
            for words in (NUMBER_WORDS, UNIT_WORDS, SENTENCE_OPENERS)
        )

    def tokens(self, column: pa.Array) -> Tokens:
        """Tokenize each text and classify its tokens as words, numbers, names or units."""
        texts = TextBuffer(column)
        code_units = _to_code_units(texts.data.tobytes().decode(errors="replace"))
        values, starts, ends = self._split(code_units)
        line_starts = np.append(0, np.flatnonzero(code_units == NEWLINE) + 1)

        kinds = np.full(len(values), WORD, np.int8)
        first_chars = code_units[starts]
        second_is_lower = (ends - starts > 1) & ~self._is_capital.take(
            code_units[starts + 1]
        )
        capitalised = np.flatnonzero(
            self._is_capital.take(first_chars) & second_is_lower
        )
        kinds[capitalised[~_is_in(values[capitalised], self._openers)]] = NAME
        kinds[
            (self._classes.take(first_chars) == _DIGIT) | _is_in(values, self._numbers)
        ] = NUMBER
        offsets = np.searchsorted(starts, line_starts[texts.lines.bounds])
        after_number = np.setdiff1d(np.flatnonzero(kinds == NUMBER) + 1, offsets)
        kinds[after_number[_is_in(values[after_number], self._units)]] = UNIT
        return Tokens(values, kinds, offsets)

    def _split(
        self, code_units: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        classes = self._classes.take(code_units)
        between_digits = (
            np.flatnonzero((classes[:-2] == _DIGIT) & (classes[2:] == _DIGIT)) + 1
        )
        classes[between_digits[np.isin(code_units[between_digits], list(b".,:/"))]] = (
            _DIGIT
        )
        is_boundary = (classes[1:] != classes[:-1]) | (classes[1:] == _IDEOGRAPH)
        boundaries = np.flatnonzero(np.pad(is_boundary, 1, constant_values=True))
        is_token = classes[boundaries[:-1]] != _GAP
        starts = boundaries[:-1][is_token]
        ends = boundaries[1:][is_token]
        return (
            hash_bytes(
                self._folded.take(code_units).view(np.uint8), 2 * starts, 2 * ends
            ),
            starts,
            ends,
        )


def _to_code_units(text: str) -> np.ndarray:
    return np.frombuffer(text.replace("ß", "ss").encode("utf-16-le"), "<u2")


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category == "Lo" and unicodedata.east_asian_width(character) == "W":
        return _IDEOGRAPH
    return {"L": _LETTER, "M": _LETTER, "N": _DIGIT}.get(category[0], _GAP)


def _is_in(values: np.ndarray, word_hashes: pa.Array) -> np.ndarray:
    return pc.is_in(pa.array(values), word_hashes).to_numpy(zero_copy_only=False)
