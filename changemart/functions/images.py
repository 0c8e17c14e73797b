"""Row images: JSON text of a source row, read field by field.

An image is parsed once into ``map<string,string>``.  Text values come back
unquoted and numbers keep their JSON spelling, so a quoted number and a bare one
read the same, as a text extraction operator on JSON does.  Typed columns are
made with ``try_cast`` after parsing: a bad value becomes NULL instead of failing
the whole job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

IMAGE_MAP = "map<string,string>"


def parse_image(image: Column | str) -> Column:
    """Parse a JSON row image to a string map; NULL or invalid JSON gives NULL."""
    return F.from_json(image if isinstance(image, Column) else F.col(image), IMAGE_MAP)


def with_parsed(df: DataFrame, **parsed: Column) -> DataFrame:
    """Add columns whose values are parsed exactly once per row.

    The values pass through a one-element generator.  The optimizer inlines an
    aliased expression into every filter and projection that uses it, which
    would parse a JSON text once per use; a generator's output is a boundary it
    does not inline through, so later filters on the parsed values cost nothing.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in parsed.items()]))))
