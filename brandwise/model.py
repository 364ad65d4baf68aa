"""Latent factor model that scores a customer-brand pair by the dot product of their vectors."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import size


@dataclass(frozen=True)
class FactorModel:
    """Factor vectors of length ``rank`` for ``customers`` (cust_id, features) and ``brands`` (brand_id, features)."""

    customers: DataFrame
    brands: DataFrame
    rank: int

    @classmethod
    def from_vectors(cls, customers: DataFrame, brands: DataFrame) -> FactorModel:
        """Create a model from two vector tables, inferring the rank from the vector length."""
        return cls(
            customers, brands, vector_length(brands) or vector_length(customers) or 1
        )

    def for_brands(self, brand_ids: DataFrame) -> FactorModel:
        """Return a copy of the model filtered to the given brands."""
        return replace(
            self, brands=self.brands.join(brand_ids, "brand_id", "left_semi")
        )

    def for_customers(self, cust_ids: DataFrame) -> FactorModel:
        """Return a copy of the model filtered to the given customers."""
        return replace(
            self, customers=self.customers.join(cust_ids, "cust_id", "left_semi")
        )


def vector_length(vectors: DataFrame) -> int | None:
    """Return the length of the ``features`` vectors, or None if the table is empty."""
    first_row = vectors.select(size("features")).first()
    return first_row and first_row[0]
