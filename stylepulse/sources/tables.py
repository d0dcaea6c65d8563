"""Input tables: their schemas and readers that bind columns by name.

The raw inputs arrive as Parquet or as headed CSV files, one per table, in a
folder.  Readers select every declared column by name and cast it to its
declared type, so a file whose columns come in another order still loads
correctly, and extra columns are pruned at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared columns and Spark types of every input table, in their stored order.
INPUT_SCHEMAS: dict[str, tuple[tuple[str, str], ...]] = {
    "products": (
        ("product_id", "bigint"),
        ("brand", "string"),
        ("category", "string"),
        ("gender", "string"),
        ("collection", "string"),
        ("silhouette", "string"),
        ("color", "string"),
        ("list_price", "double"),
    ),
    "inventory_receipts": (
        ("product_id", "bigint"),
        ("week_start", "date"),
        ("units_received", "bigint"),
    ),
    "web_events": (
        ("ts", "timestamp_ntz"),
        ("date", "date"),
        ("user_id", "bigint"),
        ("session_id", "string"),
        ("region", "string"),
        ("event_type", "string"),
        ("product_id", "bigint"),
    ),
    "shop_orders": (
        ("order_id", "bigint"),
        ("order_ts", "timestamp_ntz"),
        ("user_id", "bigint"),
        ("region", "string"),
        ("discount_pct", "double"),
    ),
    "order_items": (
        ("order_id", "bigint"),
        ("product_id", "bigint"),
        ("quantity", "bigint"),
        ("unit_price", "double"),
        ("markdown_pct", "double"),
        ("is_returned", "bigint"),
    ),
    "style_rules": (
        ("rule_id", "bigint"),
        ("brand", "string"),
        ("category", "string"),
        ("gender", "string"),
        ("silhouette", "string"),
        ("color", "string"),
    ),
    "return_base_rates": (
        ("category", "string"),
        ("base_rate", "double"),
    ),
}

# The five raw inputs of the weekly job, in load order.
RAW_INPUTS: tuple[str, ...] = ("products", "inventory_receipts", "web_events", "shop_orders", "order_items")


def ddl(name: str) -> str:
    """Spark DDL string of an input table's declared schema."""
    return ", ".join(f"`{c}` {t}" for c, t in INPUT_SCHEMAS[name])


def bind_by_name(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of ``name`` by name, cast to their declared types."""
    return df.select(*[F.col(f"`{c}`").cast(t).alias(c) for c, t in INPUT_SCHEMAS[name]])


def input_path(folder: str, name: str, fmt: str = "parquet") -> str:
    """Location of one input table inside a folder of inputs."""
    return f"{folder.rstrip('/')}/{name}.{fmt}"


def read_csv_table(spark: SparkSession, path: str, infer: bool = True, multi_line: bool = False) -> DataFrame:
    """Scan a headed, comma-separated file; quotes are escaped by doubling them.

    A large file is read in several tasks, unless ``multi_line`` allows line breaks inside fields.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", infer)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .csv(path)
    )


def read_input(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one input table from ``folder`` (Parquet or headed CSV), typed by name."""
    path = input_path(folder, name, fmt)
    if fmt == "parquet":
        raw = spark.read.parquet(path)
    elif fmt == "csv":
        raw = read_csv_table(spark, path, infer=False)
    else:
        raise ValueError(f"unsupported input format: {fmt}")
    return bind_by_name(raw, name)


def path_status(path: str):
    """Status of a file or folder in whatever file system Spark reads it from; None if there is none."""
    spark = SparkSession.active()
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = location.getFileSystem(spark._jsc.sc().hadoopConfiguration())
    return store.getFileStatus(location) if store.exists(location) else None


def missing_inputs(folder: str, names: tuple[str, ...] = RAW_INPUTS, fmt: str = "parquet") -> list[str]:
    """Names of inputs whose file or folder is absent."""
    return [n for n in names if path_status(input_path(folder, n, fmt)) is None]


class Inputs:
    """Lazily read input tables of one folder; each table is scanned where it is used."""

    def __init__(self, spark: SparkSession, folder: str, fmt: str = "parquet"):
        self.spark = spark
        self.folder = folder
        self.fmt = fmt

    def __getitem__(self, name: str) -> DataFrame:
        return read_input(self.spark, self.folder, name, self.fmt)

    @property
    def products(self) -> DataFrame:
        return self["products"]

    @property
    def inventory_receipts(self) -> DataFrame:
        return self["inventory_receipts"]

    @property
    def web_events(self) -> DataFrame:
        return self["web_events"]

    @property
    def shop_orders(self) -> DataFrame:
        return self["shop_orders"]

    @property
    def order_items(self) -> DataFrame:
        return self["order_items"]

    @property
    def style_rules(self) -> DataFrame:
        return self["style_rules"]

    @property
    def return_base_rates(self) -> DataFrame:
        return self["return_base_rates"]
