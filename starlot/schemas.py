"""Schema definitions for every layer, and the four dimensions of the star schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
BOOLEAN = BooleanType()


def schema(*schemas: StructType, **columns: DataType) -> StructType:
    """Merge schemas and named columns. A duplicate column keeps its first position and takes its last type."""
    column_types = {
        field.name: field.dataType for struct in schemas for field in struct
    } | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


@dataclass(frozen=True)
class Dimension:
    """A dimension with a business id, a surrogate key and an optional descriptive label.

    A ``renamable`` label is recorded on each sale, so one id can have several. Other labels are derived from the id.
    """

    name: str
    label: str | None = None
    renamable: bool = False

    @property
    def id(self) -> str:
        return f"{self.name}_id"

    @property
    def key(self) -> str:
        return f"dim_{self.name}_key"

    @property
    def table(self) -> str:
        return f"dim_{self.name}"

    @property
    def attributes(self) -> list[str]:
        """The id column and the label column, if any."""
        return [self.id, self.label] if self.label else [self.id]

    @property
    def attribute_schema(self) -> StructType:
        return schema(**dict.fromkeys(self.attributes, TEXT))

    @property
    def schema(self) -> StructType:
        return schema(schema(**{self.key: BIGINT}), self.attribute_schema)


BRANCH = Dimension("branch", "branch_name", renamable=True)
DEALER = Dimension("dealer", "dealer_name", renamable=True)
BOOKING_DATE = Dimension("date")
MODEL = Dimension("model", "model_category")
DIMENSIONS = (BRANCH, DEALER, BOOKING_DATE, MODEL)

# Sales have no primary key. The grain is the four business ids, or their surrogate keys, and need not be unique.
GRAIN = [dimension.id for dimension in DIMENSIONS]
FACT_KEYS = [dimension.key for dimension in DIMENSIONS]
MEMBER_COLUMNS = [column for dimension in DIMENSIONS for column in dimension.attributes]
MEASURES = ["revenue", "units_sold", "rev_per_unit"]

SALES_SCHEMA = schema(
    branch_id=TEXT,
    dealer_id=TEXT,
    model_id=TEXT,
    revenue=BIGINT,
    units_sold=INT,
    date_id=TEXT,
    sale_day=INT,
    sale_month=INT,
    sale_year=INT,
    branch_name=TEXT,
    dealer_name=TEXT,
    product_name=TEXT,
)
REFINED_SALES_SCHEMA = schema(
    SALES_SCHEMA, units_sold=TEXT, model_category=TEXT, rev_per_unit=DOUBLE
)
FACTS = schema(
    **dict.fromkeys(FACT_KEYS, BIGINT),
    revenue=BIGINT,
    units_sold=TEXT,
    rev_per_unit=DOUBLE,
)

# Lineage columns, stored with each sale in the warehouse. They are null if the source does not provide them.
DELIVERY_SCHEMA = schema(delivery_no=INT)
FILE_POSITION_SCHEMA = schema(file_name=TEXT, line_no=BIGINT)
LINEAGE_SCHEMA = schema(DELIVERY_SCHEMA, FILE_POSITION_SCHEMA)

CSV_LINES_SCHEMA = schema(FILE_POSITION_SCHEMA, line_text=TEXT)
LOAD_CONTROL_SCHEMA = schema(source_name=TEXT, last_load=TEXT)
