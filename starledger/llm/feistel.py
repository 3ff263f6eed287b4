"""A keyed permutation of any integer range, using a Feistel network with cycle walking.

Follows Black and Rogaway, "Ciphers with Arbitrary Finite Domains" (2002), with keyed BLAKE2b as
the round function. It is not a certified cipher such as FF1.
"""

import math
from collections.abc import Callable, Sequence
from hashlib import blake2b

_ROUNDS = 10


class FeistelCipher:
    """A family of permutations keyed by one secret. Set ``inverse`` to decrypt."""

    def __init__(self, secret: bytes, inverse: bool = False):
        if not secret:
            raise ValueError("the secret must not be empty")
        self._key = blake2b(secret).digest()
        self._inverse = inverse

    def permute(
        self,
        value: int,
        domain_size: int,
        tweak: str,
        is_allowed: Callable[[int], bool] = lambda _: True,
    ) -> int:
        """Permute a value within the allowed values below ``domain_size``. Each tweak gives a different permutation."""
        modulus = math.isqrt(domain_size - 1) + 1
        keyed_hasher = blake2b(f"{tweak}|{domain_size}|".encode(), key=self._key)

        def round_function(round_idx: int, half: int) -> int:
            hasher = keyed_hasher.copy()
            hasher.update(f"{round_idx}|{half}".encode())
            return int.from_bytes(hasher.digest())

        while True:
            left, right = divmod(value, modulus)
            for round_idx in range(_ROUNDS):
                if self._inverse:
                    left, right = (
                        right - round_function(_ROUNDS - 1 - round_idx, left)
                    ) % modulus, left
                else:
                    left, right = (
                        right,
                        (left + round_function(round_idx, right)) % modulus,
                    )
            value = left * modulus + right
            if value < domain_size and is_allowed(value):
                return value

    def permute_symbols(
        self, symbols: Sequence, alphabets: Sequence[Sequence], tweak: str
    ) -> list:
        """Permute a sequence as one mixed-radix integer, keeping each symbol within its own alphabet."""
        value = 0
        for symbol, alphabet in zip(symbols, alphabets, strict=True):
            value = value * len(alphabet) + alphabet.index(symbol)
        value = self.permute(value, math.prod(map(len, alphabets)), tweak)
        permuted = []
        for alphabet in reversed(alphabets):
            value, symbol_idx = divmod(value, len(alphabet))
            permuted.append(alphabet[symbol_idx])
        return permuted[::-1]
