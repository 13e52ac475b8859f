"""Elements of XML documents held in a text column."""

from __future__ import annotations

from xml.parsers import expat

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ELEMENTS = "array<struct<elem_no:int,path:string,elem_text:string>>"


def parse_elements(document: str | None) -> list[tuple[int, str, str]] | None:
    """Number, path and own text of each element, by start tag; None for what is not one well-formed document."""
    if not document:
        return None
    found: list[tuple[str, list[str]]] = []
    around: list[int] = []

    def start(name: str, _attributes) -> None:
        found.append((f"{found[around[-1]][0]}/{name}" if around else name, []))
        around.append(len(found) - 1)

    parser = expat.ParserCreate("utf-8")  # whatever encoding the text declares, it is decoded already
    parser.StartElementHandler = start
    parser.EndElementHandler = lambda _name: around.pop()
    parser.CharacterDataHandler = lambda text: found[around[-1]][1].append(text)
    try:
        parser.Parse(document.encode(), True)
    except (expat.ExpatError, UnicodeEncodeError):
        return None
    return [(n, path, "".join(parts)) for n, (path, parts) in enumerate(found, 1)]


def xml_elements(column: str) -> Column:
    """The elements of each document as an array, null where it is not well-formed."""
    @F.pandas_udf(ELEMENTS)
    def parse(documents: pd.Series) -> pd.Series:
        names = ("elem_no", "path", "elem_text")
        return pd.Series([None if (e := parse_elements(d)) is None else [dict(zip(names, x, strict=True)) for x in e]
                          for d in documents], dtype=object)

    return parse(F.col(column))


def explode_xml(df: DataFrame, column: str) -> DataFrame:
    """One row per element of each document, adding ``elem_no``, ``path`` and ``elem_text``.

    An element's text leaves out that of elements within it. Null, empty and
    ill-formed documents give no rows (see :func:`invalid_xml`).
    """
    return df.select("*", F.inline(xml_elements(column)))


def invalid_xml(df: DataFrame, column: str) -> DataFrame:
    """The rows whose document :func:`explode_xml` cannot read."""
    return df.withColumn("_elements", xml_elements(column)).where(F.col("_elements").isNull()).drop("_elements")
