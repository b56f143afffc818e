"""Token ids of texts of any length."""

from __future__ import annotations

import json
import re
from functools import lru_cache

import tiktoken

#: Split pattern of the byte-level vocabulary: contractions, words, numbers, signs, white space.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space as the split pattern sees it, in runs that it cannot look through.
_LONG_BLANKS = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{50000,}")


@lru_cache(maxsize=4)
def byte_level_encoding(path: str, words: str = WORDS) -> tiktoken.Encoding:
    """The byte-level BPE vocabulary of a ``tokenizers`` file, as a faster encoder.

    Its ids equal those of the file's own library, also for strings that name special
    tokens: each is one id.
    """
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    special = {x["content"]: x["id"] for x in model["added_tokens"]}
    # The file writes each byte as a printable character: itself, or one from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    to_byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(map(to_byte.__getitem__, token)): rank
             for token, rank in model["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=words, mergeable_ranks=ranks, special_tokens=special)


def byte_level_ids(path: str, text: str, special: bool = True) -> list[int]:
    """Ids of a text; with ``special``, strings that name special tokens are one id each.

    The encoder fails on very long runs of white space.  Such a run is one unit of the
    split pattern, but for a last blank that goes to the word behind it; it is encoded
    as such, which gives the same ids.
    """
    encoding = byte_level_encoding(path)
    if not _LONG_BLANKS.search(text):
        return encoding.encode(text, allowed_special="all") if special else encoding.encode_ordinary(text)
    names = sorted(encoding.special_tokens_set, key=len, reverse=True) if special else []
    parts = re.split(f"({'|'.join(map(re.escape, names))})", text) if names else [text]
    ids: list[int] = []
    for part in parts:
        if part in names:
            ids += encoding.encode(part, allowed_special="all")
            continue
        done = 0
        for blanks in _LONG_BLANKS.finditer(part):
            end = blanks.end() - (blanks.end() < len(part))
            ids += encoding.encode_ordinary(part[done:blanks.start()])
            ids += byte_level_encoding(path, r"[\s\S]+").encode_ordinary(part[blanks.start():end])
            done = end
        ids += encoding.encode_ordinary(part[done:])
    return ids
