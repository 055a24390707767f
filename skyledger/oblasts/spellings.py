"""Default alias dictionary, used when the inputs do not provide one."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.documents import from_documents
from skyledger.sources.schemas import TABLES

# Ukraine's regions in alphabetical order, each with the names, towns and known typos that the
# sources use for it.
OBLAST_SPELLINGS = {
    "Автономна Республіка Крим": ("crimea", "autonomous republic of crimea"),
    "Вінницька область": (
        "вінницька",
        "вінницька область",
        "vinnytsia oblast",
        "vinnytsia",
    ),
    "Волинська область": (
        "волинська",
        "волинська область",
        "volyn oblast",
        "lutsk",
        "lutsk oblast",
    ),
    "Дніпропетровська область": (
        "дніпропетровська",
        "дніпропетровська область",
        "dnipropetrovsk oblast",
        "dnipro",
        "kryvyi rih",
        "dnipropetrovsk oblas",
    ),
    "Донецька область": ("донецька", "донецька область", "donetsk oblast", "donetsk"),
    "Житомирська область": (
        "житомирська",
        "житомирська область",
        "zhytomyr oblast",
        "zhytomyr",
    ),
    "Закарпатська область": (
        "закарпатська",
        "закарпатська область",
        "zakarpattia oblast",
        "uzhhorod",
    ),
    "Запорізька область": (
        "запорізька",
        "запорізька область",
        "zaporizhzhia oblast",
        "zaporizhzhia",
    ),
    "Івано-Франківська область": (
        "івано-франківська",
        "івано-франківська область",
        "ivano-frankivsk oblast",
        "ivano-frankivsk",
        "ivano-frankivsk obкlast",
    ),
    "Київ": ("київ", "м. київ", "місто київ", "kyiv"),
    "Київська область": ("київська", "київська область", "kyiv oblast"),
    "Кіровоградська область": (
        "кіровоградська",
        "кіровоградська область",
        "kirovohrad oblast",
        "kropyvnytskyi",
    ),
    "Луганська область": (
        "луганська",
        "луганська область",
        "luhansk oblast",
        "luhansk",
    ),
    "Львівська область": ("львівська", "львівська область", "lviv oblast", "lviv"),
    "Миколаївська область": (
        "миколаївська",
        "миколаївська область",
        "mykolaiv oblast",
        "mykolaiv",
    ),
    "Одеська область": (
        "одеська",
        "одеська область",
        "odesa oblast",
        "odessa oblast",
        "odesa",
        "odessa",
    ),
    "Полтавська область": (
        "полтавська",
        "полтавська область",
        "poltava oblast",
        "poltava",
        "kremenchuk",
    ),
    "Рівненська область": ("рівненська", "рівненська область", "rivne oblast", "rivne"),
    "Севастополь": ("sevastopol",),
    "Сумська область": ("сумська", "сумська область", "sumy oblast", "sumy"),
    "Тернопільська область": (
        "тернопільська",
        "тернопільська область",
        "ternopil oblast",
        "ternopil",
    ),
    "Харківська область": (
        "харківська",
        "харківська область",
        "kharkiv oblast",
        "kharkiv",
    ),
    "Херсонська область": (
        "херсонська",
        "херсонська область",
        "kherson oblast",
        "kherson",
    ),
    "Хмельницька область": (
        "хмельницька",
        "хмельницька область",
        "khmelnytskyi oblast",
        "khmelnytskyi",
        "starokostiantyniv",
    ),
    "Черкаська область": (
        "черкаська",
        "черкаська область",
        "cherkasy oblast",
        "cherkasy",
    ),
    "Чернівецька область": (
        "чернівецька",
        "чернівецька область",
        "chernivtsi oblast",
        "chernivtsi",
    ),
    "Чернігівська область": (
        "чернігівська",
        "чернігівська область",
        "chernihiv oblast",
        "chernihiv",
    ),
}


def built_in_aliases(spark: SparkSession) -> DataFrame:
    """Return the built-in spellings as an `oblast_aliases` table."""
    rows = [
        {"alias": alias, "oblast": oblast}
        for oblast, aliases in OBLAST_SPELLINGS.items()
        for alias in aliases
    ]
    return from_documents(spark, rows, TABLES["oblast_aliases"])
