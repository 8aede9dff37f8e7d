"""Find secrets in documents: candidates by pattern, false positives removed by a random forest.

Everything here is DataFrame functions and Spark ML, without Python on the executors.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.texts import unused_name

#: Characters of the text before and after a candidate that are looked at.
NEIGHBOURS = 40
MARK = "\u0001"
REPLACEMENT = "<SECRET>"
THRESHOLD = 0.5

#: Words near a secret.
SECRET_WORDS = r"(?i)(secret|token|passw|passphrase|passcode|pass(?![a-z])|pwd|credential|api.?key|access.?key|private|auth|bearer)"
#: Words near a checksum, an id or a version, which look like secrets.
HARMLESS_WORDS = r"(?i)(commit|sha\d|md5|checksum|digest|etag|uuid|revision|isbn|order|invoice|version|build|example)"
#: Words that occur inside names and placeholders, seldom inside random keys.
DICTIONARY = (
    r"(?i)(access|account|address|application|archive|assets|backup|button|changeme|class|client|config|content|"
    r"context|controller|counter|create|customer|data|default|delete|document|download|example|factory|file|folder|"
    r"function|group|handler|header|history|image|index|insert|invoice|item|label|library|list|message|method|model|"
    r"module|number|object|option|order|package|page|param|photo|placeholder|process|product|project|property|query|"
    r"record|release|report|request|response|result|sample|schema|section|select|server|service|session|setting|"
    r"static|status|storage|string|summary|system|table|template|test|thumb|update|upload|user|value|version|widget|"
    r"window|your)"
)
#: Values that stand for something else: calls, variables, templates, masks, and names of types and constants.
STAND_INS = (
    r"(?i)^(none|null|nil|true|false|undefined|str|string|text|int|bool|optional|bytes|self|this)\b|"
    r"^[$%<{\[(]|^[*x.•-]+$|^[a-z_][\w.]*[(\[]|^[a-z_]+(\.[a-z_]+)+$"
)

#: A run of at least 16 characters as keys and tokens use them, with a digit among them.
KEY = r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*[0-9])[A-Za-z0-9_+/-]{16,}"
#: What stands between a secret word and its value: the rest of the name, then a sign, "is", a call or the space after an option.
_ASSIGNS = (
    r"[\w.-]{0,40}+(?:\\?[\"'`])?+\]?+(?:[ \t]*+(?::[ \t]*[\w.\[\]|?]{1,40}[ \t]+=[ \t]|=>|:=|={1,3}|(?<!://[\w.-]{0,60}):|>)|"
    r"[ \t]+is[ \t]|\((?=[\"'`])|(?<=--[\w-]{2,80})[ \t])[ \t]*+(?:(?i:bearer|basic|token)[ \t]++)?+(?:\\?[\"'`])?+"
)
#: A value goes to its closing quote; without quotes to the next space, setting or tag, less closing punctuation.
_VALUE = (
    r"(?<=\\[\"'`])[^\"'`\\\r\n]++|(?<=\")(?:\\.|[^\"\\\r\n])++(?=\")|(?<=')(?:\\.|[^'\\\r\n])++(?=')|(?<=`)[^`\r\n]++(?=`)|"
    r"(?![\"'`])(?:(?![&;,][\w.-]{1,40}+=|</|[\"'`][,;:)\]}>]|[\"'`,;.:)\]}>]{1,9}+(?:\s|$))\S)++"
)
#: Each kind of candidate: what comes before it, and the candidate.
CANDIDATES = (
    f"()({KEY})",
    f"({SECRET_WORDS.replace('(?i)(', '(?i:')}{_ASSIGNS})({_VALUE})",
    r"(://[^\s/:@\"<>]{0,200}+:)([^\s/\"<>]+(?=@[\w\[]))",
)


def _has_candidates() -> Column:
    return F.coalesce(F.col("text").rlike("|".join(CANDIDATES)), F.lit(False))


def find_candidates(docs: DataFrame) -> DataFrame:
    """Every candidate with its place and its neighbourhood.

    Candidates are long runs that look like keys, and values of any length and
    characters that are assigned to secret words or stand as passwords in URLs.
    Returns doc_id, start (characters before it in the text), candidate, before
    and after. A key inside a longer value is a candidate of its own. Null
    texts have none.
    """
    plain = F.translate("text", MARK, " ")
    split = [F.split(F.regexp_replace(plain, kind, f"$1{MARK}$2{MARK}"), MARK) for kind in CANDIDATES]
    found = docs.where(_has_candidates()).select("doc_id", F.posexplode(F.array(*split)).alias("kind", "parts"))
    pieces = found.where(F.size("parts") > 1).withColumn(
        "starts",
        F.expr("aggregate(parts, array(0L), (s, p) -> concat(s, array(element_at(s, -1) + length(p))))"),
    )
    odd = F.filter(F.sequence(F.lit(0), F.size("parts") - 1), lambda i: i % 2 == 1)
    hits = F.transform(
        odd,
        lambda i: F.struct(
            F.get("starts", i).alias("start"),
            F.get("parts", i).alias("candidate"),
            F.right(F.get("parts", i - 1), F.lit(NEIGHBOURS)).alias("before"),
            F.left(F.get("parts", i + 1), F.lit(NEIGHBOURS)).alias("after"),
        ),
    )
    listed = pieces.select("doc_id", "kind", F.explode(hits).alias("hit")).select("doc_id", "kind", "hit.*")
    is_key = F.col("candidate").rlike(f"^{KEY}$") & ~F.col("before").rlike("[A-Za-z0-9_+/-]$") & ~F.col("after").rlike("^[A-Za-z0-9_+/-]")
    return listed.where((F.col("kind") == 0) | ~is_key).drop("kind")


def _features() -> dict[str, Column]:
    text = F.col("candidate")
    length = F.length(text)
    share = lambda kept: F.length(F.regexp_replace(text, f"[^{kept}]", "")) / length
    changes = F.length(F.regexp_replace(text, r"(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])|(?<=[a-z])(?=[A-Z])", "  "))
    return {
        "length": length.cast("double"),
        "digits": share("0-9"),
        "upper": share("A-Z"),
        "lower": share("a-z"),
        "hex": share("0-9a-f"),
        "joints": share("_+/-"),
        "transitions": (changes - length) / 2 / length,
        "variety": F.size(F.array_distinct(F.split(text, ""))) / F.least(length, F.lit(40)),
        "dictionary": (length - F.length(F.regexp_replace(text, DICTIONARY, ""))) / length,
        "in_path": F.col("before").rlike(r"[./\\:]$|://\S*$").cast("double")
        + F.col("after").rlike(r"^[./\\][A-Za-z]").cast("double"),
        "assigned": F.col("before").rlike(r"[=:]\s*[\"']?$").cast("double"),
        "quoted": F.col("before").rlike("[\"'`]$").cast("double"),
        "in_prose": F.col("before").rlike(r"(:|\bis)\s+$").cast("double"),
        "in_url": F.col("before").rlike(r"://[^\s/]*:$").cast("double") * F.col("after").startswith("@").cast("double"),
        "symbols": F.length(F.regexp_replace(text, r"[\w\s+/-]", "")) / length,
        "spaces": F.length(F.regexp_replace(text, r"\S", "")) / length,
        "stand_in": text.rlike(STAND_INS).cast("double"),
        "secret_words": F.col("before").rlike(SECRET_WORDS).cast("double"),
        "harmless_words": F.concat("before", F.lit(" "), "after").rlike(HARMLESS_WORDS).cast("double"),
    }


def _with_features(candidates: DataFrame) -> DataFrame:
    """The candidates with one ``feature_`` column each; a missing neighbourhood is an empty one."""
    filled = candidates.where("length(candidate) > 0").fillna("", ["before", "after"])
    return filled.select("*", *(column.alias(f"feature_{name}") for name, column in _features().items()))


def train_secret_filter(findings: DataFrame, trees: int = 40, depth: int = 8) -> PipelineModel:
    """A random forest that tells secrets from false positives.

    ``findings`` are reviewed candidates: candidate, before, after and
    is_secret (0 or 1). Rows without a candidate or a label are left out.
    """
    known = _with_features(findings.where("is_secret IN (0, 1)").withColumn("label", F.col("is_secret").cast("double")))
    names = [name for name in known.columns if name.startswith("feature_")]
    joined = VectorAssembler(inputCols=names, outputCol="features")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=11)
    return PipelineModel([joined, forest.fit(joined.transform(known))])


def scan_secrets(docs: DataFrame, secret_filter: PipelineModel, threshold: float = THRESHOLD) -> DataFrame:
    """The secrets in all documents.

    Returns doc_id, start, length, secret and probability, one row per secret
    and place; a key inside a longer secret has a row of its own. Documents with a null or empty text have none; repeated rows
    give repeated findings.
    """
    judged = secret_filter.transform(_with_features(find_candidates(docs)))
    scored = judged.withColumn("likely", vector_to_array("probability")[1])
    return scored.where(F.col("likely") >= threshold).select(
        "doc_id", "start", F.length("candidate").alias("length"), F.col("candidate").alias("secret"),
        F.col("likely").alias("probability"),
    )


def _without_places(text: Column, places: Column) -> Column:
    """The text with each of the sorted, perhaps overlapping places replaced."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at"))

    def step(so_far: Column, place: Column) -> Column:
        between = F.substring(text, (so_far.at + 1).cast("int"), (place.start - so_far.at).cast("int"))
        done = F.when(place.start >= so_far.at, F.concat(so_far.done, between, F.lit(REPLACEMENT))).otherwise(so_far.done)
        return F.struct(done.alias("done"), F.greatest(so_far.at, place.end).alias("at"))

    return F.aggregate(places, start, step, lambda all: F.concat(all.done, F.substring(text, (all.at + 1).cast("int"), F.length(text))))


def _without_repeats(text: Column, secret: Column) -> Column:
    """The text with a secret replaced wherever else it occurs, if it cannot be an ordinary word or number."""
    quoted = F.concat(F.lit(r"(?<![A-Za-z0-9])\Q"), F.replace(secret, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E(?![A-Za-z0-9])"))
    telling = secret.rlike(r"^(?=.*[0-9])(?=.*[^0-9.,]).{6,}$")
    return (
        F.when(F.length(secret) >= 16, F.replace(text, secret, F.lit(REPLACEMENT)))
        .when(telling, F.regexp_replace(text, quoted, F.lit(REPLACEMENT)))
        .otherwise(text)
    )


def mask_secrets(docs: DataFrame, secret_filter: PipelineModel, threshold: float = THRESHOLD) -> DataFrame:
    """All documents with their secrets replaced by ``<SECRET>``, with all their columns.

    Documents without candidates pass as they are; only the others are joined
    with their findings, by a digest of id and text, so that missing and
    repeated ids do no harm. A secret that is repeated in its document without
    a secret word beside it is replaced there too, unless it is an ordinary
    word, a number or shorter than six characters. Null and empty texts stay as they are.
    """
    suspect = _has_candidates()
    digest = F.sha2(F.concat_ws(MARK, F.col("doc_id").cast("string"), "text"), 256)
    found = scan_secrets(docs.select(digest.alias("doc_id"), "text"), secret_filter, threshold)
    place = F.struct("start", (F.col("start") + F.col("length")).alias("end"))
    listed = found.groupBy(F.col("doc_id").alias("digest")).agg(
        F.sort_array(F.collect_set(place)).alias("places"), F.sort_array(F.collect_set("secret"), False).alias("secrets")
    )
    name = unused_name(docs.columns, "found")
    listed = listed.select(F.struct("digest", "places", "secrets").alias(name))
    masked = F.aggregate(F.col(name)["secrets"], _without_places(F.col("text"), F.col(name)["places"]), _without_repeats)
    joined = docs.where(suspect).join(listed, digest == F.col(name)["digest"], "left")
    joined = joined.withColumn("text", F.when(F.col(name).isNull(), F.col("text")).otherwise(masked))
    return docs.where(~suspect).unionByName(joined.select(docs.columns))


#: What follows secret words in ordinary sentences and in code.
PROSE = (
    "the a an not required optional missing invalid wrong correct expired empty stored hashed encrypted sent used kept that "
    "to in for your simple patience people everyone practice please see enter must should never always changed reset"
).split()
CODE = (
    "None null true str String getPassword() get_token(user) os.environ[ config.password self.token settings.SECRET "
    "${DB_PASSWORD} $TOKEN <password> {{secret}} %s ******** xxxxxxxx request.form.get( process.env.TOKEN changeme your_token"
).split()


def starter_findings(spark: SparkSession, rows: int = 8000) -> DataFrame:
    """Made-up findings to train on before own reviewed ones exist.

    Half are random keys and passwords in the formats of common services and
    settings, half are what such patterns find by mistake: checksums, ids,
    numbers, file names, placeholders, code and plain prose. None is a real secret.
    """
    pick = lambda n, salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n)).cast("int")
    any_of = lambda values, salt: F.get(F.array(*map(F.lit, values)), pick(len(values), salt))
    seeds = (F.sha2(F.concat(F.lit(letter), F.col("id").cast("string")), 256) for letter in "ab")
    made = spark.range(rows).withColumn("random", F.concat(*seeds)).select(
        "id",
        "random",
        F.regexp_replace(F.base64(F.unhex("random")), "[^A-Za-z0-9]", "7").alias("mixed"),
        F.regexp_replace("random", "[a-f]", "").alias("digits"),
        F.translate("random", "0123456789", "ghiklmnors").alias("letters"),
        any_of(("the", "of the", "config", "and", "in", "is", "value", "", "see", "with"), 0).alias("word"),
        any_of(PROSE, 4).alias("prose"),
        any_of(CODE, 5).alias("code"),
        any_of("!#$%&*?@^~", 3).alias("symbol"),
        pick(25, 1).alias("size"),
        pick(9, 2).alias("short"),
    )
    made = made.withColumn("lettered", F.substring("letters", F.lit(1), 4 + F.col("short")))
    made = made.withColumn("brief", F.substring("mixed", F.lit(1), 5 + F.col("short")))
    random, mixed, digits, letters, size, short = map(F.col, ("random", "mixed", "digits", "letters", "size", "short"))
    word, prose, code, symbol, lettered, brief = map(F.col, ("word", "prose", "code", "symbol", "lettered", "brief"))
    number = F.substring(digits, 1, 3)
    named = F.concat(F.initcap(lettered), F.substring(digits, 1, 4), symbol)
    kinds = [
        (1, F.concat(F.lit("AKIA"), F.upper(F.substring(mixed, 1, 16))), " "),
        (1, F.concat(F.lit("ghp_"), F.substring(mixed, 1, 36)), " "),
        (1, F.substring(random, F.lit(1), 16 + size), " password="),
        (1, F.substring(random, 1, 40), ' token = "'),
        (1, F.substring(mixed, F.lit(1), 16 + size), " api_key: "),
        (1, F.substring(mixed, F.lit(1), 20 + size), ' secret="'),
        (0, F.substring(random, 1, 40), " commit "),
        (0, F.substring(random, 1, 32), " md5: "),
        (0, F.substring(digits, 1, 16), " "),
        (0, F.concat(F.lit("report_summary_"), number, F.lit("_final")), " /files/"),
        (0, F.concat(F.lit("updateCustomerRecord"), number), " "),
        (0, F.concat(F.lit("your-password-example-"), number), " password="),
        (1, named, ' password = "', '"'),
        (1, named, " password: "),
        (1, named, " password is "),
        (1, F.concat(lettered, number), " pwd="),
        (1, brief, " secret="),
        (1, brief, " token: '", "'"),
        (1, lettered, ' password="', '"'),
        (1, lettered, " passwd="),
        (1, F.concat(brief, symbol), " postgres://app:", "@db/"),
        (1, F.concat(lettered, number), " https://user:", "@host/"),
        (1, lettered, " redis://:", "@cache:"),
        (1, F.concat_ws(" ", lettered, F.substring(letters, 20, 5), F.substring(letters, 30, 6)), ' passphrase = "', '"'),
        (1, F.concat(lettered, F.lit(" "), symbol, number, F.lit("; "), brief), ' password": "', '"'),
        (1, F.concat(brief, F.lit("."), F.substring(mixed, 20, 6)), " Authorization: Bearer "),
        (0, prose, " password: "),
        (0, prose, " password is "),
        (0, prose, " the secret is "),
        (0, prose, " token: "),
        (0, F.concat_ws(" ", F.lit("Enter"), prose, word, prose), ' "password": "', '"'),
        (0, code, " password = "),
        (0, code, " token="),
        (0, code, " secret: "),
        (0, code, ' api_key = "', '"'),
        (0, F.concat(F.lit("user_"), prose), " auth="),
        (0, F.substring(digits, F.lit(1), 1 + short % 3), " tokens: "),
        (0, prose, " author: "),
    ]
    each = F.array(
        *(
            F.struct(F.lit(s).alias("is_secret"), c.alias("candidate"), F.lit(b).alias("lead"), F.lit("".join(a)).alias("tail"))
            for s, c, b, *a in kinds
        )
    )
    found = made.where(F.col("id") * len(kinds) < rows).select("word", F.inline(each))
    before, after = F.concat("word", "lead"), F.concat("tail", F.lit(" "), "word")
    return found.select("candidate", before.alias("before"), after.alias("after"), "is_secret")
