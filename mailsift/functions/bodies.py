"""Extract a message's body from its array of MIME nodes.

Plain text takes precedence over HTML, even if it is empty. In multipart mail, the body excludes
nodes marked as attachments but includes the text of embedded messages.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailsift.functions.binding import built_once, let
from mailsift.functions.markup import flat_text, layout_text, extract_visible_text
from mailsift.functions.noise import denoise
from mailsift.functions.text import REPLACEMENT_CHARACTER, null_to_empty, strip

PLAIN = "text/plain"
HTML = "text/html"


def texts_of_type(nodes: Column, content_type: str) -> Column:
    """Return the text of each node of a content type, including attachments, with '' for null."""
    matching_nodes = F.filter(
        nodes, lambda node: F.lower(node.content_type) == content_type
    )
    return F.transform(matching_nodes, lambda node: null_to_empty(node.text))


def _body_texts(nodes: Column | str, is_multipart: str, content_type: str) -> Column:
    def is_body_node(node: Column) -> Column:
        return ~(
            F.col(is_multipart) & F.lower(node.disposition).eqNullSafe("attachment")
        )

    return texts_of_type(F.filter(nodes, is_body_node), content_type)


def body_source(nodes: str = "nodes", is_multipart: str = "is_multipart") -> Column:
    """Return the source of the body: 'plain', 'html' or 'none'."""
    return (
        F.when(F.size(_body_texts(nodes, is_multipart, PLAIN)) > 0, "plain")
        .when(F.size(_body_texts(nodes, is_multipart, HTML)) > 0, "html")
        .otherwise("none")
    )


@built_once
def matching_body(nodes: str = "nodes", is_multipart: str = "is_multipart") -> Column:
    """Return the body used for keyword matching, including quotes and signatures. Never null.

    U+FFFD is removed so that an invalid byte inside a keyword does not prevent a match.
    """

    def join_texts(texts: Column) -> Column:
        return F.replace(F.array_join(texts, "\n"), F.lit(REPLACEMENT_CHARACTER))

    html_fallback = flat_text(join_texts(_body_texts(nodes, is_multipart, HTML)))
    return let(
        _body_texts(nodes, is_multipart, PLAIN),
        lambda plain: F.when(F.size(plain) > 0, join_texts(plain)).otherwise(
            html_fallback
        ),
    )


@built_once
def readable_body(nodes: str = "nodes", is_multipart: str = "is_multipart") -> Column:
    """Return the human-readable body, with a blank line between its parts. Never null."""
    html = F.array_remove(_body_texts(nodes, is_multipart, HTML), "")
    parts = let(
        _body_texts(nodes, is_multipart, PLAIN),
        lambda plain: F.when(
            F.size(plain) > 0, F.array_remove(F.transform(plain, strip), "")
        ).otherwise(F.transform(html, layout_text)),
    )
    return strip(F.array_join(parts, "\n\n"))


@built_once
def cleaned_body(nodes: str = "nodes", is_multipart: str = "is_multipart") -> Column:
    """Return the readable body with noise removed, for archiving."""
    return denoise(readable_body(nodes, is_multipart))


@built_once
def visible_body(nodes: str = "nodes", is_multipart: str = "is_multipart") -> Column:
    """Return the body as a mail client displays it, with line breaks, for analysis. Never null.

    Unlike rule matching, this excludes the bodies of embedded messages and falls back to HTML if
    the plain text is blank. Parts that follow an embedded message are kept.
    """
    return _displayed_body_texts(nodes, is_multipart, "ph")


@built_once
def enclosed_body(nodes: str = "nodes", is_multipart: str = "is_multipart") -> Column:
    """Return the text of embedded messages, which `visible_body` excludes. Never null."""
    return _displayed_body_texts(nodes, is_multipart, "PH")


def _displayed_body_texts(nodes: str, is_multipart: str, type_codes: str) -> Column:
    """Return the displayed text of the nodes whose one-letter code is in `type_codes`.

    The codes are `m` (embedded message), `c` (container), `p` (plain), `h` (HTML) and `o` (other).
    The node array does not record where an embedded message ends. Its body is assumed to be its
    first text part, plus the HTML alternative if both are in a container, and gets uppercase codes.
    """

    def encode_node_type(node: Column) -> Column:
        content_type = F.lower(node.content_type)
        leaf_code = (
            F.when(content_type == PLAIN, "p")
            .when(content_type == HTML, "h")
            .otherwise("o")
        )
        container_code = F.when(content_type == "message/rfc822", "m").when(
            content_type.like("multipart/%"), "c"
        )
        return container_code.otherwise(leaf_code)

    def extract_text(body_nodes: Column) -> Column:
        plain, html = (
            F.array_join(_body_texts(body_nodes, is_multipart, t), "\n")
            for t in (PLAIN, HTML)
        )
        return let(
            strip(plain),
            lambda text: F.when(text != "", text).otherwise(extract_visible_text(html)),
        )

    node_codes = F.regexp_replace(
        F.array_join(F.transform(nodes, encode_node_type), ""), "(mc*+)p", "$1P"
    )
    node_codes = F.split(F.regexp_replace(node_codes, "(m|mc++(?:Pc*+)?)h", "$1H"), "")
    selected_nodes = let(
        node_codes,
        lambda codes: F.filter(nodes, lambda _, i: codes[i].isin(*type_codes)),
    )
    return F.replace(let(selected_nodes, extract_text), F.lit(REPLACEMENT_CHARACTER))
