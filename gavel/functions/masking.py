"""Replacing references and names by made-up ones that only a secret key can reproduce."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_HEX, _CONSONANTS, _VOWELS = "0123456789abcdef", "bcdfghjklmnprstv", "aeiouaeiouaeioua"
_LOW = 0xFFFFFFFF
_TURNS = 4


def _secret(key: str, use: str) -> str:
    if not key:
        raise ValueError("masking needs a secret key")
    return hashlib.sha256(f"{use}:{key}".encode()).hexdigest()


def masked_reference(ref: Column, key: str) -> Column:
    """Another whole number for each number: never the same one, and never one number for two.

    The two halves of the number are mixed by keyed hashes in several turns,
    which can be undone (a Feistel network). After half of the turns one bit
    is flipped and the turns are undone. So every number has exactly one
    partner, which is never itself. NULL stays NULL.
    """
    secrets = [_secret(key, f"reference {turn}") for turn in range(_TURNS)]

    def turn(state: Column, secret: Column) -> Column:
        digest = F.sha2(F.concat(secret, state["right"].cast("string")), 256)
        mixed = state["left"].bitwiseXOR(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long"))
        return F.struct(state["right"].alias("left"), mixed.alias("right"))

    def turns(state: Column, order: list[str], finish: Callable[[Column], Column]) -> Column:
        return F.aggregate(F.array(*map(F.lit, order)), state, turn, finish)

    number = ref.cast("long")
    halves = F.struct(F.shiftrightunsigned(number, 32).alias("left"), number.bitwiseAND(F.lit(_LOW)).alias("right"))
    # Undoing takes the halves the other way round, and the secrets from the last to the first.
    flipped = turns(halves, secrets, lambda s: F.struct(
        s["right"].alias("left"), s["left"].bitwiseXOR(F.lit(1).cast("long")).alias("right")))
    return turns(flipped, secrets[::-1], lambda s: F.shiftleft(s["right"], 32).bitwiseOR(s["left"]))


def masked_name(name: Column, owner: Column, label: str, key: str) -> Column:
    """An invented name such as ``Ba-ko-ri Tu-me-la`` for ``owner``; NULL and blank names stay.

    No run of letters is longer than two, so it shares no longer word with
    any real name. ``label`` tells the names of one owner apart.
    """
    digest = F.sha2(F.concat(F.lit(_secret(key, f"name {label}")), owner.cast("string")), 256)

    def syllable(i: int) -> Column:
        return F.concat(F.translate(F.substring(digest, 2 * i + 1, 1), _HEX, _CONSONANTS),
                        F.translate(F.substring(digest, 2 * i + 2, 1), _HEX, _VOWELS))

    words = [F.concat_ws("-", F.initcap(syllable(i)), syllable(i + 1), syllable(i + 2)) for i in (0, 3)]
    return F.when(name.rlike(r"[^\s\u00A0]"), F.concat_ws(" ", *words)).otherwise(name)
