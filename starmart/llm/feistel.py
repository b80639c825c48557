"""Keyed, format-preserving permutations of integer ranges and text."""

import hashlib
import math
import string
import unicodedata
from collections.abc import Callable, Sequence

_NUM_ROUNDS = 10
_ASCII_CLASSES = {
    character: alphabet
    for alphabet in (string.digits, string.ascii_lowercase, string.ascii_uppercase)
    for character in alphabet
}


class FeistelCipher:
    """An alternating Feistel network with cycle walking (Black and Rogaway, "Ciphers with arbitrary finite
    domains", 2002). Each `tweak` selects an independent permutation; set `inverse` to invert all of them.
    """

    def __init__(self, key: bytes, inverse: bool = False):
        if not key:
            raise ValueError("The key must not be empty.")
        self._key = hashlib.sha256(key).digest()
        self._sign = -1 if inverse else 1

    def permute(
        self,
        value: int,
        domain_size: int,
        tweak: str,
        is_valid: Callable[[int], bool] = lambda _: True,
    ) -> int:
        """Map `value` one-to-one within the integers below `domain_size` that satisfy `is_valid`."""
        radix = math.isqrt(domain_size)
        moduli = (-(-domain_size // radix), radix)
        keyed_hash = hashlib.shake_256(self._key + f"{tweak}/{domain_size:x}/".encode())
        digest_bytes = domain_size.bit_length() // 16 + 16
        halves = list(divmod(value, radix))
        while True:
            for round_index in range(_NUM_ROUNDS)[:: self._sign]:
                side = round_index % 2
                round_hash = keyed_hash.copy()
                round_hash.update(b"%d/%x" % (round_index, halves[1 - side]))
                halves[side] = (
                    halves[side]
                    + self._sign * int.from_bytes(round_hash.digest(digest_bytes))
                ) % moduli[side]
            value = halves[0] * radix + halves[1]
            if value < domain_size and is_valid(value):
                return value

    def permute_places(
        self,
        values: Sequence,
        alphabets: Sequence[Sequence],
        tweak: str,
        is_valid: Callable[[list], bool] = lambda _: True,
    ) -> list:
        """Permute `values` as one mixed-radix number, keeping each position within its own alphabet."""

        def unrank(number: int) -> list:
            symbols = []
            for alphabet in reversed(alphabets):
                number, index = divmod(number, len(alphabet))
                symbols.append(alphabet[index])
            return symbols[::-1]

        rank = 0
        for value, alphabet in zip(values, alphabets):
            rank = rank * len(alphabet) + alphabet.index(value)
        domain_size = math.prod(map(len, alphabets))
        return unrank(
            self.permute(
                rank, domain_size, tweak, lambda number: is_valid(unrank(number))
            )
        )

    def permute_text(self, text: str, tweak: str) -> str:
        """Map digits to digits and letters to letters of the same case and script, leaving the rest unchanged.

        Long texts are processed in blocks to keep the running time linear.
        """
        blocks = [text[start : start + 256] for start in range(0, len(text), 256)]
        return "".join(
            "".join(
                self.permute_places(
                    block,
                    [_get_alphabet(character) for character in block],
                    f"{tweak}/{index}",
                )
            )
            for index, block in enumerate(blocks)
        )


def _get_alphabet(character: str) -> str:
    if character.isascii() or not character.isalnum():
        return _ASCII_CLASSES.get(character, character)
    start = ord(character) // 128 * 128
    category = unicodedata.category(character)
    return "".join(
        other
        for other in map(chr, range(start, start + 128))
        if unicodedata.category(other) == category
    )
