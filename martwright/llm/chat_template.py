"""A chat template that delimits turns with special tokens and round-trips any text losslessly.

    <s>[SYS]...[/SYS][INST]...[/INST][ANSWER]...</s>[ROLE]tool[SAYS]...[/ROLE]

In messages and role names, backslashes are doubled and each special token is escaped with a
backslash after its first character, so that content can never be parsed as a marker.
"""

import re
from collections.abc import Iterator

BOS_TOKEN = "<s>"
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
OTHER_ROLE = "[ROLE]"
OTHER_TEXT = "[SAYS]"
OTHER_END = "[/ROLE]"
SPECIAL_TOKENS = (
    BOS_TOKEN,
    *sum(ROLE_MARKERS.values(), ()),
    OTHER_ROLE,
    OTHER_TEXT,
    OTHER_END,
)

_SPECIAL_TOKEN_PATTERN = "|".join(map(re.escape, SPECIAL_TOKENS))
_ESCAPE_RE = re.compile(rf"\\|{_SPECIAL_TOKEN_PATTERN}")
_UNESCAPE_RE = re.compile(r"\\(.)", re.DOTALL)
_ROLE_BY_MARKER = {
    start_marker: role for role, (start_marker, _) in ROLE_MARKERS.items()
}


def escape(text: str) -> str:
    """Escape backslashes and special tokens in the text."""
    return _ESCAPE_RE.sub(lambda match: f"{match[0][0]}\\{match[0][1:]}", text)


def unescape(text: str) -> str:
    """Reverse ``escape`` to recover the original text."""
    return _UNESCAPE_RE.sub(r"\1", text)


def render(role: str, text: str) -> list[str]:
    """Render a turn as alternating markers and escaped text, with the message second to last."""
    if role in ROLE_MARKERS:
        return [ROLE_MARKERS[role][0], escape(text), ROLE_MARKERS[role][1]]
    return [OTHER_ROLE, escape(role), OTHER_TEXT, escape(text), OTHER_END]


def parse(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield ``(role, text)`` for each turn in a formatted string."""
    pieces = re.split(f"({_SPECIAL_TOKEN_PATTERN})", formatted)
    for i in range(1, len(pieces), 2):
        if pieces[i] in _ROLE_BY_MARKER:
            yield _ROLE_BY_MARKER[pieces[i]], unescape(pieces[i + 1])
        elif pieces[i] == OTHER_TEXT:
            yield unescape(pieces[i - 1]), unescape(pieces[i + 1])
