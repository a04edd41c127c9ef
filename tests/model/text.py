"""Reference implementations of text processing, by character or by line."""

import re
import unicodedata
from html.parser import HTMLParser


def normalize(text, width=True, kana=True, spaces=True):
    chars = []
    for char in unicodedata.normalize("NFKC", text or "") if width else text or "":
        if kana and (0x3041 <= ord(char) <= 0x3096 or char in "ゝゞ"):
            char = unicodedata.lookup(
                unicodedata.name(char).replace("HIRAGANA", "KATAKANA")
            )
        chars.append(char)
    lowered = "".join(chars).lower()
    return " ".join(lowered.split()) if spaces else lowered


def _find(text, marker, start=0):
    match = re.compile(re.escape(marker), re.IGNORECASE).search(text, start)
    return match.start() if match else -1


def cut_signature(text):
    lines = text.split("\n")
    for idx in range(1, len(lines) - 1):
        if lines[idx].startswith("--") and not lines[idx].lstrip("-").strip():
            return "\n".join(lines[:idx])
    return text


def cut_ruler(text):
    return text.partition("\n===")[0]


def make_truncator(*markers):
    def truncate(text):
        position = 0
        for marker in markers:
            position = _find(text, marker, position)
            if position < 0:
                return text
            position += len(marker)
        return text[: _find(text, markers[0])]

    return truncate


def is_quoted(line):
    return line.lstrip().startswith(">")


def unquote(text):
    output_lines, pending_blanks = [], []
    for line in text.split("\n"):
        if not line.strip():
            pending_blanks.append(line)
            continue
        output_lines += [""] if is_quoted(line) else [*pending_blanks, line]
        pending_blanks = []
    return "\n".join(output_lines + pending_blanks)


def cut_reply_header(text):
    trimmed = text.rstrip()
    start = _find(trimmed[: -len(" wrote:")], "\non ")
    return text[:start] if trimmed.lower().endswith(" wrote:") and start >= 0 else text


def squeeze(text):
    while "\n\n\n" in text:
        text = text.replace("\n\n\n", "\n\n")
    return text


FOOTERS = {
    "disclaimer_ja": make_truncator("このメールは", "機密", "含まれている"),
    "disclaimer_en": make_truncator("this email", "confidential"),
    "unsubscribe_ja": make_truncator("配信停止", "こちら"),
    "unsubscribe_en": make_truncator("unsubscribe"),
}
CLEANING_STEPS = {
    "signature": cut_signature,
    **FOOTERS,
    "quoted_lines": unquote,
    "reply_header": cut_reply_header,
    "blank_lines": squeeze,
    "trim": str.strip,
}


def clean(text):
    for step in CLEANING_STEPS.values():
        text = step(text)
    return text


class _VisibleText(HTMLParser):
    def __init__(self):
        super().__init__()
        self.pieces, self.hidden = [], False

    def handle_data(self, data):
        if not self.hidden:
            self.pieces.append(data)

    def handle_starttag(self, tag, attrs):
        self.hidden = tag in ("script", "style")
        self.pieces.append(" ")

    def handle_endtag(self, tag):
        self.hidden = False
        self.pieces.append(" ")

    handle_comment = handle_decl = handle_pi = unknown_decl = handle_endtag


def flatten(html):
    parser = _VisibleText()
    parser.feed(html or "")
    parser.close()
    return " ".join("".join(parser.pieces).split())


def _rewrite_tags(text, rewrite):
    """Apply `rewrite` to each span from a '<' to the next '>', scanning left to right.

    The callback receives the text between the brackets and the offset after the '>'. It returns
    (replacement, offset to resume from), or None to leave the '<' unchanged.
    """
    chunks, position = [], 0
    while (start := text.find("<", position)) >= 0 and (
        end := text.find(">", start)
    ) >= 0:
        replacement, next_position = rewrite(text[start + 1 : end], end + 1) or (
            "<",
            start + 1,
        )
        chunks += [text[position:start], replacement]
        position = next_position
    return "".join(chunks) + text[position:]


def lay_out(html):
    html = html or ""

    def strip_script_style(tag, offset):
        for name in ("script", "style"):
            if (
                tag.lower().startswith(name)
                and (end := _find(html, f"</{name}>", offset)) >= 0
            ):
                return "", end + len(name) + 3
        return None

    def replace_br(tag, offset):
        return (
            ("\n", offset) if tag.removesuffix("/").rstrip().lower() == "br" else None
        )

    def replace_p_end(tag, offset):
        return ("\n\n", offset) if tag.rstrip().lower() == "/p" else None

    text = html
    for rewrite in (
        strip_script_style,
        replace_br,
        replace_p_end,
        lambda tag, offset: ("", offset),
    ):
        text = _rewrite_tags(text, rewrite)
    return squeeze(text).strip()


def blank_tags(html):
    return _rewrite_tags(html or "", lambda tag, offset: (" ", offset) if tag else None)
