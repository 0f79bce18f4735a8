"""Markup extraction: page text to titles, headings, blocks and block lines.

A page is one row; its h1, h2 and pre elements become an array in document order, so
every per-page rule below is an expression on that row and needs no shuffle. Comments,
scripts and styles are first replaced by an empty placeholder tag, which keeps text-node
boundaries and hides any headings they contain. Text nodes are the pieces between tags;
character references are decoded once, last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.entities import decode_entities
from ..functions.patterns import LINE_BREAK
from ..functions.text import trim_ws

HIDDEN = (
    r"(?is)<!--.*?(?:-->|\z)"
    r"|<script(?:[\s/][^>]*)?>.*?(?:</script\s*>|\z)"
    r"|<style(?:[\s/][^>]*)?>.*?(?:</style\s*>|\z)"
)
# An element reaches to its own closing tag. One without it, before the next of its kind opens,
# ends where any element starts.
ELEMENT = (
    r"(?is)<(h1|h2|pre)(?:[\s/][^>]*)?>"
    r"([^<]*+(?:<(?!/?\1[\s/>])[^<]*+)*+(?=</\1[\s/>])|.*?(?=</\1[\s/>]|<(?:h1|h2|pre)[\s/>]|\z))"
)
NESTED = r"(?i)<(?:h1|h2|pre)[\s/>]"
TAG = r"</?[A-Za-z][^>]*>|<![^>]*>|<\?[^>]*>"

ELEMENT_TYPE = "array<struct<tag:string,nodes:array<string>>>"


def _indices(arr: Column) -> Column:
    """0-based positions of an array, empty for an empty array."""
    return F.when(F.size(arr) > 0, F.sequence(F.lit(0), F.size(arr) - 1)).otherwise(
        F.array().cast("array<int>")
    )


def _top_elements(visible: Column) -> Column:
    """h1, h2 and pre elements of a text, without those inside another one, each with its markup."""
    tags = F.regexp_extract_all(visible, F.lit(ELEMENT), 1)
    bodies = F.regexp_extract_all(visible, F.lit(ELEMENT), 2)
    # zip_with evaluates each whole-page array once; indexing one array from inside a
    # lambda over the other would rescan the page for every element.
    return F.zip_with(tags, bodies, lambda tag, body: F.struct(F.lower(tag).alias("tag"), body.alias("body")))


def elements(html: Column) -> Column:
    """h1, h2 and pre elements in document order, each with its decoded text nodes. An element inside
    another one counts for itself too, and its text belongs to both."""
    visible = F.regexp_replace(html, HIDDEN, "<!>")
    found = F.flatten(F.transform(_top_elements(visible), lambda e: F.when(
        e["body"].rlike(NESTED), F.concat(F.array(e), _top_elements(e["body"]))
    ).otherwise(F.array(e))))
    return F.transform(found, lambda e: F.struct(e["tag"].alias("tag"), F.transform(F.split(e["body"], TAG, -1), decode_entities).alias("nodes")))


def joined_text(nodes: Column) -> Column:
    """Text nodes concatenated as they are (outer and inner spaces kept)."""
    return F.array_join(nodes, "")


def title_text(nodes: Column) -> Column:
    """Text nodes trimmed, empty ones dropped, joined by one space."""
    return F.array_join(F.filter(F.transform(nodes, trim_ws), lambda x: x != ""), " ")


def label_text(nodes: Column) -> Column:
    """Group label: text nodes trimmed and joined with nothing, up to the first comma."""
    return F.substring_index(F.array_join(F.transform(nodes, trim_ws), ""), ",", 1)


def split_lines(text: Column) -> Column:
    """Lines of a block as str.splitlines() gives them: a final break adds no empty line."""
    body = F.regexp_replace(text, rf"(?:{LINE_BREAK})\z", "")
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(body, LINE_BREAK, -1))


def title_of(els: Column) -> Column:
    """Title of the first h1, NULL without one."""
    first = F.try_element_at(F.filter(els, lambda e: e["tag"] == "h1"), F.lit(1))
    return F.when(first.isNotNull(), title_text(first["nodes"]))


def headings_of(els: Column) -> Column:
    """Each h2 with heading_no, raw heading text, group label and the paired block_no.

    A heading takes the first pre element after it anywhere on the page, even past other
    headings; its block_no is the number of pre elements before the heading when one follows.
    """
    positions = _indices(els)
    h2 = F.filter(positions, lambda i: F.element_at(els, i + 1)["tag"] == "h2")
    pre = F.filter(positions, lambda i: F.element_at(els, i + 1)["tag"] == "pre")

    def heading(p: Column, k: Column) -> Column:
        nodes = F.element_at(els, p + 1)["nodes"]
        before = F.size(F.filter(pre, lambda q: q < p))
        return F.struct(
            k.alias("heading_no"),
            joined_text(nodes).alias("heading"),
            label_text(nodes).alias("group_name"),
            F.when(before < F.size(pre), before).alias("block_no"),
        )

    return F.transform(h2, heading)


def blocks_of(els: Column) -> Column:
    """Text of each pre element, in order."""
    return F.transform(F.filter(els, lambda e: e["tag"] == "pre"), lambda e: joined_text(e["nodes"]))


def headings(marked: DataFrame) -> DataFrame:
    """One row per h2: page_name, heading_no, heading, group_name, block_no."""
    return marked.select("page_name", F.explode(headings_of(F.col("elements"))).alias("h")).select(
        "page_name", "h.heading_no", "h.heading", "h.group_name", "h.block_no"
    )
