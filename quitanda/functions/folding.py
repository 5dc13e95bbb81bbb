"""Fold text to lower-case ASCII inside the JVM.

ASCII folding lower-cases the text, applies Unicode NFKD decomposition and drops non-ASCII characters.
Spark has no NFKD function, but each character folds independently, so a lookup table is built once from
Python's Unicode database and applied with built-in functions.
"""

import json
import re
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import expr, translate

# No character beyond the first two Unicode planes decomposes to ASCII.
_FOLDABLE_CODE_POINTS = range(0x20000)
_COMBINING_ACCENTS = "".join(map(chr, range(0x300, 0x370)))


@cache
def _build_folding_map() -> dict[str, str]:
    """Map characters changed by folding to their non-empty ASCII form, with punctuation replaced by a space."""
    folding_map = {}
    for character in map(chr, _FOLDABLE_CODE_POINTS):
        folded = (
            unicodedata.normalize("NFKD", character.lower())
            .encode("ascii", "ignore")
            .decode()
        )
        if folded and folded != character:
            folding_map[character] = re.sub("[^a-z0-9]+", " ", folded)
    return folding_map


def fold_letters(text: str) -> Column:
    """Apply single-character replacements and strip combining accents. This first pass is enough for most texts."""
    single_char_map = {
        character: folded
        for character, folded in _build_folding_map().items()
        if len(folded) == 1
    }
    return translate(
        text,
        "".join(single_char_map) + _COMBINING_ACCENTS,
        "".join(single_char_map.values()),
    )


def fold_ligatures(text: str) -> Column:
    """Expand ligatures, fractions and the like, and drop other non-ASCII characters. Apply after ``fold_letters``."""
    multi_char_map = {
        character: folded
        for character, folded in _build_folding_map().items()
        if len(folded) > 1
    }
    lookup = f"from_json(r'{json.dumps(multi_char_map, ensure_ascii=False)}', 'map<string, string>')"
    segments = rf"regexp_extract_all({text}, r'\p{{ASCII}}+|\P{{ASCII}}', 0)"
    expanded = f"transform({segments}, piece -> if(ascii(piece) < 128, piece, try_element_at({lookup}, piece)))"
    return expr(
        f"if(octet_length({text}) > length({text}), array_join({expanded}, ''), {text})"
    )
