"""Token ids of texts for public vocabulary files.

``.json`` files are those of the ``tokenizers`` library, ``.model`` files those of
``sentencepiece``. A byte-level BPE file whose ids follow its merges (the common case)
runs on ``tiktoken``, which gives the same ids about six times faster; any other
``.json`` file runs on ``tokenizers`` itself. The driver reads the file once and its
bytes travel with the task, so executors need no copy of the folder.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable

import numpy as np

# The split pattern that "use_regex" stands for in byte-level files.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

Encode = Callable[[str], np.ndarray]
_BUILT: dict[tuple[str, int, bool], Encode] = {}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """``name`` in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str) -> tuple[str, bytes]:
    """The file's kind (its ending) and bytes, to hand to :func:`encoder` in a task."""
    with open(path, "rb") as f:
        return os.path.splitext(path)[1], f.read()


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level files: itself where printable, else the next from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def _as_ranks(spec: dict) -> tuple[dict[bytes, int], dict[str, int]] | None:
    """Ranks and special tokens if ``spec`` is plain byte-level BPE with ids in the order of its merges, else None."""
    model, split, added = spec["model"], spec.get("pre_tokenizer") or {}, spec.get("added_tokens") or []
    plain = (
        model.get("type") == "BPE" and split.get("type") == "ByteLevel" and split.get("use_regex", True)
        and not split.get("add_prefix_space") and not spec.get("normalizer")
        and not any(model.get(k) for k in ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
        and not any(t.get(k) for t in added for k in ("lstrip", "rstrip", "single_word", "normalized"))
    )
    if not plain:
        return None
    vocab, letters, special = model["vocab"], _byte_letters(), {t["content"]: t["id"] for t in added}
    merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
    if any(vocab.get(a + b) != 256 + i for i, (a, b) in enumerate(merges)):
        return None
    ranks = {bytes(letters[c] for c in word): i for word, i in vocab.items() if word not in special}
    return (ranks, special) if len(ranks) == 256 + len(merges) else None


def _exact(content: bytes, plain: bool) -> Encode:
    from tokenizers import Tokenizer

    exact = Tokenizer.from_str(content.decode())
    exact.no_padding()
    exact.no_truncation()
    exact.encode_special_tokens = plain
    return lambda text: np.asarray(exact.encode(text, add_special_tokens=False).ids, np.uint32)


def _build(kind: str, content: bytes, plain: bool) -> Encode:
    if kind == ".model":
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=content)
        return lambda text: np.asarray(pieces.encode(text), np.uint32)
    ranks = _as_ranks(json.loads(content))
    if not ranks:
        return _exact(content, plain)
    import tiktoken

    fast = tiktoken.Encoding("byte_level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks[0], special_tokens=ranks[1])
    special, slow = set() if plain else "all", []

    def encode(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special=special, disallowed_special=())
        except ValueError:  # a run of white space that is too long for its pattern matcher
            if not slow:
                slow.append(_exact(content, plain))
            return slow[0](text)

    return encode


def encoder(vocabulary: tuple[str, bytes], plain: bool = False) -> Encode:
    """Text -> token ids, without begin, end or other added tokens. Built once in each worker process.

    ``plain``: the strings of special tokens are ordinary text.
    """
    key = (vocabulary[0], hash(vocabulary[1]), plain)
    if key not in _BUILT:
        _BUILT[key] = _build(*vocabulary, plain)
    return _BUILT[key]


def token_bytes(vocabulary: tuple[str, bytes]) -> list[bytes]:
    """The bytes of text that each id stands for, in a byte-level ``.json`` or a ``.model`` file."""
    kind, content = vocabulary
    if kind == ".model":
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=content)
        names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
        return [bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]
    spec, letters = json.loads(content), _byte_letters()
    added = {t["id"]: t["content"].encode() for t in spec.get("added_tokens") or []}
    known = {i: bytes(letters[c] for c in word) for word, i in spec["model"]["vocab"].items() if i not in added} | added
    return [known.get(i, b"") for i in range(max(known) + 1)]


# Between a character and the white space after it, a byte-level pattern always splits.
_BEFORE_SPACE = re.compile(r"(?<=\S)(?=\s)")


def safe_parts(text: str, limit: int) -> list[str]:
    """``text`` cut into parts of about ``limit`` characters whose tokens are those of the whole.

    Cuts fall only before white space that follows another character; a longer run
    without such a place stays whole. Valid for byte-level BPE.
    """
    parts, start = [], 0
    while len(text) - start > limit:
        cut = _BEFORE_SPACE.search(text, start + limit)
        if not cut or cut.start() >= len(text):
            break
        parts.append(text[start : cut.start()])
        start = cut.start()
    return [*parts, text[start:]]
