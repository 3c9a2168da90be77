"""Byte-pair token ids of texts, from a published vocabulary file."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession

#: How text is cut before merging: contractions, letters, digits, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Gaps (runs of white space, as ``PATTERN`` sees it) from this length are cut out before a text is split.
LONG_GAP = 100_000
_GAPS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG_GAP)

#: The vocabulary's special token; its id follows those of the rank file.
END_OF_TEXT = "<|endoftext|>"


def rank_file(name: str = "byte_bpe_50k.tiktoken") -> str:
    """Path of a rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def share_ranks(spark: SparkSession, path: str) -> Broadcast:
    """Send a rank file (a megabyte or so) to the executors, which need no copy of it."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def token_ids(tokenizer: tiktoken.Encoding, text: str | None, *, plain: bool = False) -> list[int]:
    """The ids of a text; like the published tokenizer, this reads ``END_OF_TEXT`` in a text as one
    token, unless ``plain``.

    ``PATTERN`` gives up on gaps of about a million characters.  It would take a gap as one piece, but
    for a last character that belongs to what follows, so such pieces are cut out beforehand.
    """
    text, ids, done = text or "", [], 0
    special = set() if plain else {END_OF_TEXT}
    encode = lambda encoding, part: encoding.encode(part, allowed_special=special, disallowed_special=())
    if len(text) >= LONG_GAP:
        for gap in _GAPS.finditer(text):
            ends = gap.end() == len(text) or special and text.startswith(END_OF_TEXT, gap.end())
            end = gap.end() - (not ends)
            ids += encode(tokenizer, text[done:gap.start()]) + encode(_unsplit(tokenizer), text[gap.start():end])
            done = end
    return ids + encode(tokenizer, text[done:])


@lru_cache(maxsize=2)
def _unsplit(tokenizer: tiktoken.Encoding) -> tiktoken.Encoding:
    """The same merges for a text taken as one piece."""
    table = {token: tokenizer.encode_single_token(token) for token in tokenizer.token_byte_values()}
    return tiktoken.Encoding("piece", pat_str=r"(?s:.+)", mergeable_ranks=table, special_tokens={})


@lru_cache(maxsize=2)
def encoder(ranks: bytes) -> tiktoken.Encoding:
    """The encoder of a rank file's content and the special token ``END_OF_TEXT``."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={END_OF_TEXT: len(table)})
