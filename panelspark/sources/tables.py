"""Declared schemas of the study's input tables and a reader for a folder of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BALANCE_COLUMNS = [
    "RENDA_FIXA_POS_CDI",
    "RENDA_FIXA_PRE",
    "RENDA_FIXA_INFLACAO",
    "MULTIMERCADOS",
    "RENDA_VARIAVEL",
    "INVEST_ALTERNATIVOS",
    "INVEST_EXT_RENDA_VARIAVEL",
    "INVEST_NO_EXTERIOR",
    "INVEST_EXTERIOR",
    "INVEST_EXT_RENDA_FIXA",
]

REQUIRED_COLUMNS = ["cliente", "anomes", "renda"]

POSITIONS_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("linha", T.LongType()),
        T.StructField("extraido_em", T.TimestampType()),
        T.StructField("cliente", T.StringType()),
        T.StructField("SEXO", T.StringType()),
        T.StructField("DT_NASCIMENTO", T.DateType()),
        T.StructField("UF_CADASTRO", T.StringType()),
        T.StructField("EST_CIVIL", T.IntegerType()),
        T.StructField("ESCOLAR", T.IntegerType()),
        T.StructField("CD_PRFL_API", T.IntegerType()),
        T.StructField("DS_OCUPACAO", T.StringType()),
        T.StructField("NM_TIP_CTRA", T.StringType()),
        T.StructField("anomes", T.IntegerType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in BALANCE_COLUMNS]
    + [T.StructField("renda", T.DoubleType())]
)

BATCHES_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("arquivo", T.StringType()),
        T.StructField("anomes_ref", T.IntegerType()),
        T.StructField("extraido_em", T.TimestampType()),
        T.StructField("carregado_em", T.TimestampType()),
        T.StructField("codificacao", T.StringType()),
        T.StructField("linhas_declaradas", T.LongType()),
    ]
)

SELECTIONS_SCHEMA = T.StructType(
    [
        T.StructField("selection_id", T.LongType()),
        T.StructField("criado_em", T.TimestampType()),
        T.StructField("regioes", T.ArrayType(T.StringType())),
        T.StructField("faixas_renda", T.ArrayType(T.StringType())),
        T.StructField("perfis", T.ArrayType(T.StringType())),
        T.StructField("ocupacoes", T.ArrayType(T.StringType())),
    ]
)

REGION_INDICATORS_SCHEMA = T.StructType(
    [
        T.StructField("regiao_codigo", T.IntegerType()),
        T.StructField("regiao", T.StringType()),
        T.StructField("escolaridade_regiao", T.DoubleType()),
        T.StructField("renda_regional", T.DoubleType()),
        T.StructField("idh_regional", T.DoubleType()),
        T.StructField("pib_percapita_regional", T.DoubleType()),
    ]
)

STATE_REGIONS_SCHEMA = T.StructType(
    [T.StructField("uf", T.StringType()), T.StructField("regiao_codigo", T.IntegerType())]
)

OCCUPATION_RULES_SCHEMA = T.StructType(
    [
        T.StructField("padrao", T.StringType()),
        T.StructField("regra", T.IntegerType()),
        T.StructField("grupo", T.StringType()),
    ]
)

MODEL_TERMS_SCHEMA = T.StructType(
    [
        T.StructField("modelo", T.StringType()),
        T.StructField("posicao", T.IntegerType()),
        T.StructField("termo", T.StringType()),
        T.StructField("estimador", T.StringType()),
        T.StructField("renda_minima", T.DoubleType()),
    ]
)

SCHEMAS = {
    "investor_months": POSITIONS_SCHEMA,
    "extract_batches": BATCHES_SCHEMA,
    "dashboard_selections": SELECTIONS_SCHEMA,
    "region_indicators": REGION_INDICATORS_SCHEMA,
    "state_regions": STATE_REGIONS_SCHEMA,
    "occupation_rules": OCCUPATION_RULES_SCHEMA,
    "model_terms": MODEL_TERMS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def table_glob(tables_dir: str, name: str) -> str:
    """A path pattern matching the table whether it is one Parquet file or a
    folder of part files; file stream sources need a pattern or a folder."""
    stem = name[:-1]
    return f"{tables_dir.rstrip('/')}/{stem}[{name[-1]}].parquet"


def require_columns(found: list[str], needed: list[str] = REQUIRED_COLUMNS) -> None:
    """Fail with the names of needed columns that a delivery lacks."""
    absent = [c for c in needed if c not in found]
    if absent:
        raise ValueError(f"required columns are absent: {', '.join(absent)}")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema.

    A declared schema keeps the plan stable and lets Catalyst push filters
    and column pruning into the Parquet scan.  An absent optional column reads
    as null; positions without a required one are refused.
    """
    if name == "investor_months":
        require_columns(spark.read.parquet(table_path(tables_dir, name)).columns)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """The study's input tables in one folder, read lazily by name."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.dir, name)
        raise AttributeError(name)
