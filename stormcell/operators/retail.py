"""Retail reporting over employees, departments, parts, stock items, providers,
cities and supply shipments.

Text parameters (supplier names, colours, states) match ignoring letter case
and surrounding white space, since the stored text mixes case and carries
stray spaces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormcell.operators.joins import bounded_broadcast


def normalized(col: Column) -> Column:
    """Lower-case text with surrounding white space removed."""
    return F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))


def text_matches(col: Column, value: str | Column) -> Column:
    other = normalized(value) if isinstance(value, Column) else F.lit(value.strip().lower())
    return normalized(col) == other


def list_employees(employee: DataFrame) -> DataFrame:
    """Every employee row with all columns."""
    return employee.select("*")


def departments_by_name(dept: DataFrame) -> DataFrame:
    """name of every department row (repeats kept); order with ``orderBy('name')``."""
    return dept.select("name")


def parts_out_of_stock(parts: DataFrame) -> DataFrame:
    """name of every part with nothing on hand."""
    return parts.where(F.col("qoh") == 0).select("name")


def employees_in_salary_range(employee: DataFrame, low: int = 9000, high: int = 10000) -> DataFrame:
    """name of employees whose salary lies in [low, high]."""
    return employee.where(F.col("salary").between(low, high)).select("name")


def employee_start_age(employee: DataFrame) -> DataFrame:
    """id, name, age_started = startyear - birthyear (null without a start year)."""
    return employee.select("id", "name", (F.col("startyear") - F.col("birthyear")).alias("age_started"))


def employees_by_surname_suffix(employee: DataFrame, suffix: str = "son") -> DataFrame:
    """id, name of employees whose surname (the text before the comma in
    'Surname, Given') ends with ``suffix``, ignoring case."""
    needle = suffix.lower() + ","
    return employee.where(F.lower(F.col("name")).contains(needle)).select("id", "name")


def _matching_providers(provider: DataFrame, supplier_name: str | None) -> DataFrame:
    """Providers whose name matches ``supplier_name``; with no name given, the
    name of the provider with the least id is used."""
    if supplier_name is None:
        first_id = provider.select(F.min("id")).scalar()
        first_name = provider.where(F.col("id") == first_id).select(F.max("name")).scalar()
        return provider.where(text_matches(F.col("name"), first_name))
    return provider.where(text_matches(F.col("name"), supplier_name))


def items_from_supplier(stock_item: DataFrame, provider: DataFrame,
                        supplier_name: str | None = None) -> DataFrame:
    """id, name of stock items delivered by a provider with the given name."""
    ids = _matching_providers(provider, supplier_name).select(F.col("id").alias("supplier")).distinct()
    return stock_item.join(bounded_broadcast(ids), "supplier", "left_semi").select("id", "name")


def items_with_supplier(stock_item: DataFrame, provider: DataFrame,
                        supplier_name: str | None = None) -> DataFrame:
    """id, item, supplier: each item of a matching provider with the provider's name."""
    prov = _matching_providers(provider, supplier_name).select(
        F.col("id").alias("supplier"), F.col("name").alias("supplier_name"))
    return (stock_item.join(bounded_broadcast(prov), "supplier")
            .select("id", F.col("name").alias("item"), F.col("supplier_name").alias("supplier")))


def cities_hosting_suppliers(city: DataFrame, provider: DataFrame) -> DataFrame:
    """id, name of cities with at least one provider (semi-join: each city once)."""
    hosts = provider.select(F.col("city").alias("id")).where(F.col("id").isNotNull()).distinct()
    return city.join(hosts, "id", "left_semi").select("id", "name")


def parts_heavier_than(parts: DataFrame, part_id: int | None = None) -> DataFrame:
    """id, name, color of parts strictly heavier than a reference part.

    The reference part defaults to the least id. Its weight is a scalar
    subquery; an unknown id or a null weight gives an empty result.
    """
    ref_id = F.lit(part_id) if part_id is not None else parts.select(F.min("id")).scalar()
    ref_weight = parts.where(F.col("id") == ref_id).select(F.max("weight")).scalar()
    return parts.where(F.col("weight") > ref_weight).select("id", "name", "color")


def parts_heavier_than_join(parts: DataFrame, part_id: int | None = None) -> DataFrame:
    """The same rows as ``parts_heavier_than``, written as a join instead of a
    subquery: each part meets the reference part (at most one row, since ids are
    unique, so it is broadcast) on ``weight > reference weight``."""
    ref_id = F.lit(part_id) if part_id is not None else parts.select(F.min("id")).scalar()
    ref = parts.where(F.col("id") == ref_id).select(F.col("weight").alias("ref_weight"))
    return (parts.join(F.broadcast(ref), F.col("weight") > F.col("ref_weight"))
            .select("id", "name", "color"))


def heaviest_parts(parts: DataFrame, k: int = 4) -> DataFrame:
    """rank plus all part columns for the k heaviest parts (ties by id)."""
    order = [F.col("weight").desc(), F.col("id").asc()]
    top = parts.where(F.col("weight").isNotNull()).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "id", "name", "color", "weight", "qoh")


def average_part_weight(parts: DataFrame, color: str = "black") -> DataFrame:
    """avg_weight of parts of a colour; always one row, null when none match."""
    return parts.where(text_matches(F.col("color"), color)).agg(F.avg("weight").alias("avg_weight"))


def delivered_weight_by_supplier(provider: DataFrame, city: DataFrame, supply: DataFrame,
                                 parts: DataFrame, state: str = "Mass") -> DataFrame:
    """supplier, weight_total: sum of quan * weight of shipments by providers in
    a state, grouped by provider name.

    Shipments are restricted to the state's providers and summed per
    (supplier, part) before meeting the parts table, so repeated shipments never
    travel through the join one by one.
    """
    cities = city.where(text_matches(F.col("state"), state)).select(F.col("id").alias("city"))
    sellers = provider.join(bounded_broadcast(cities), "city", "left_semi").select(
        F.col("id").alias("supplier"), F.col("name").alias("supplier_name"))
    shipped = (supply.join(bounded_broadcast(sellers.select("supplier")), "supplier", "left_semi")
               .groupBy("supplier", "part").agg(F.sum("quan").alias("quan")))
    weights = parts.select(F.col("id").alias("part"), "weight")
    per_part = shipped.join(weights, "part")
    return (per_part.join(bounded_broadcast(sellers), "supplier")
            .groupBy(F.col("supplier_name").alias("supplier"))
            .agg(F.sum(F.col("quan") * F.col("weight")).cast("long").alias("weight_total")))


def below_average_items(stock_item: DataFrame) -> DataFrame:
    """Stock items priced strictly below the mean of all non-null prices."""
    mean_price = stock_item.select(F.avg("price")).scalar()
    return stock_item.where(F.col("price") < mean_price)
