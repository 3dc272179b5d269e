"""Retail reports and key checks over the retail tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormcell.operators import checks, retail
from stormcell.plans.common import Tables, input_tag
from stormcell.session import output_path


def list_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Every employee row with all columns."""
    return retail.list_employees(Tables(spark, folder).employee)


def departments_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Department names in alphabetical order, repeats kept."""
    return retail.departments_by_name(Tables(spark, folder).dept).orderBy("name")


def parts_out_of_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Names of parts with nothing on hand."""
    return retail.parts_out_of_stock(Tables(spark, folder).parts)


def employees_in_salary_range(spark: SparkSession, folder: str) -> DataFrame:
    """Names of employees earning between 9000 and 10000 inclusive."""
    return retail.employees_in_salary_range(Tables(spark, folder).employee, 9000, 10000)


def employee_start_age(spark: SparkSession, folder: str) -> DataFrame:
    """Each employee's age when they started."""
    return retail.employee_start_age(Tables(spark, folder).employee)


def employees_by_surname_suffix(spark: SparkSession, folder: str) -> DataFrame:
    """Employees whose surname ends in 'son', ignoring case."""
    return retail.employees_by_surname_suffix(Tables(spark, folder).employee, "son")


def items_from_supplier(spark: SparkSession, folder: str, supplier_name: str | None = None) -> DataFrame:
    """Stock items delivered by providers with a given name (default: the name of the provider with the
    least id)."""
    t = Tables(spark, folder)
    return retail.items_from_supplier(t.stock_item, t.provider, supplier_name)


def items_with_supplier(spark: SparkSession, folder: str, supplier_name: str | None = None) -> DataFrame:
    """Stock items of providers with a given name, with the provider's name."""
    t = Tables(spark, folder)
    return retail.items_with_supplier(t.stock_item, t.provider, supplier_name)


def cities_hosting_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """Cities where at least one provider is located."""
    t = Tables(spark, folder)
    return retail.cities_hosting_suppliers(t.city, t.provider)


def parts_heavier_than(spark: SparkSession, folder: str, part_id: int | None = None) -> DataFrame:
    """Parts strictly heavier than a reference part (default: the part with the least id)."""
    return retail.parts_heavier_than(Tables(spark, folder).parts, part_id)


def heaviest_parts(spark: SparkSession, folder: str) -> DataFrame:
    """The four heaviest parts, ranked (ties by id)."""
    return retail.heaviest_parts(Tables(spark, folder).parts, k=4)


def average_part_weight(spark: SparkSession, folder: str) -> DataFrame:
    """Average weight of black parts; one row, null when none match."""
    return retail.average_part_weight(Tables(spark, folder).parts, "black")


def delivered_weight_by_supplier(spark: SparkSession, folder: str, state: str = "Mass") -> DataFrame:
    """Total shipped weight (quantity x part weight) per provider name for providers in a given state."""
    t = Tables(spark, folder)
    return retail.delivered_weight_by_supplier(t.provider, t.city, t.supply, t.parts, state)


def create_below_average_items(spark: SparkSession, folder: str,
                               table_name: str = "below_average_items") -> DataFrame:
    """Write the items priced below the mean price as a named table (replaced on
    every run, never appended) and return the table."""
    rows = retail.below_average_items(Tables(spark, folder).stock_item)
    path = output_path(spark, "tables", table_name, input_tag(folder))
    rows.write.mode("overwrite").option("path", path).saveAsTable(table_name)
    return spark.table(table_name)


def supply_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Supply keys (supplier, part) that repeat or contain a null."""
    return checks.primary_key_violations(Tables(spark, folder).supply, ["supplier", "part"])


def item_supplier_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Supplier ids used by stock items that match no provider, with item counts."""
    t = Tables(spark, folder)
    return checks.foreign_key_orphans(t.stock_item, "supplier", t.provider, "id")


# Every reference between the retail tables: (child, column, parent, parent column).
RETAIL_REFERENCES = [
    ("employee", "manager", "employee", "id"),
    ("dept", "manager", "employee", "id"),
    ("stock_item", "dept", "dept", "id"),
    ("stock_item", "supplier", "provider", "id"),
    ("provider", "city", "city", "id"),
    ("supply", "supplier", "provider", "id"),
    ("supply", "part", "parts", "id"),
]


def retail_reference_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, nulls, orphan rows and orphan values for every reference between retail tables."""
    t = Tables(spark, folder)
    refs = [(f"{c}.{col} -> {p}.{pcol}", getattr(t, c), col, getattr(t, p), pcol)
            for c, col, p, pcol in RETAIL_REFERENCES]
    return checks.reference_report(refs)
