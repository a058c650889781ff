"""Token counts of whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tickwright.llm.encoding import encoder


def token_count(text: Column | str, tokenizer: str) -> Column:
    """Number of tokens of a text column by the tokenizer file at path ``tokenizer``.

    Texts are encoded in batches of about equal bytes, long ones in parts cut where no token crosses, and
    only the counts go back to Spark.  Null and empty texts count 0.  Special strings inside a text are
    handled as the tokenizer's library does by default, and no begin or end token is added.
    """

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lengths = encoder(tokenizer).lengths
        for texts in batches:
            yield pa.array(lengths(texts), pa.int64())

    return count(text)
