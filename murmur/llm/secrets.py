"""Secret scanning: candidate strings, sorted out by a random forest.

Everything runs as DataFrame operations. Long runs of letters, digits and signs
are candidates, and so is whatever follows a word such as "password". A forest
trained on labelled findings tells credentials from hashes, identifiers,
numbers, file names and plain words.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Candidates anywhere: at least 16 characters that keys and tokens are made of. An equals sign is part of one only as
#: padding at its end; elsewhere it parts a setting's name from its value.
CANDIDATE = r"[A-Za-z0-9+/_\-]{16,}(?:={1,2}(?![A-Za-z0-9+/_=\-]))?"
#: Candidates of any length and with any signs but quotes and white space: what follows a credential word.
#: The first look-behinds only spare most characters the last one.
NAMED = (r"(?<=[\s\p{Punct}&&[^+/_\-]])(?=[^\s\"'`=:>,;(\[{])"
         r"(?<=(?i:key|token|secret|passw(?:or)?d|pwd|auth\w{0,12}|bearer|credentials?|private)[\s\p{Punct}&&[^_]]{1,12})"
         r"[^\s\"'`]+?(?=[\s\"'`]|</|$)")
#: Signed tokens: parts joined by dots.
SIGNED = r"eyJ[A-Za-z0-9_\-]{8,}(?:\.[A-Za-z0-9_\-]{8,}){1,2}"
#: What stands between a user's name and the host in an address.
IN_ADDRESS = r"(?<=://[^\s/:@]{1,40}:)[^\s/@\"'`]+(?=@)"
#: Beginnings that issuers give to their keys.
ISSUED = r"^(AKIA|ASIA|AIza|gh[opsu]_|github_pat_|glpat-|xox[abprs]-|sk[-_]|eyJ)"
#: Characters of context kept on either side of a candidate.
AROUND = 40
#: Words that names and file names are made of and credentials are not.
DICTIONARY = ("access account admin api application archive article asset backup build button cache class client code config content "
              "data default dev device document example file font function header home html icon image index info item key label "
              "language library list local login main message model module name number object order package page path photo "
              "plugin post product profile public release report request response sample script search secret section server "
              "service session static status style system table template test text thumb title token update upload user value "
              "version video web widget").split()
#: Neighbouring words that speak for and against a credential.
CREDENTIAL = r"(?i)((key|token|secret|passw(or)?d|pwd|auth\w*|bearer|credentials?|private)\W{0,12}|://[^\s/:@]+:)$"
CREDENTIAL_WORD = r"(?i)://|key|token|secret|passw|pwd|auth|bearer|credential|private"
OTHER = r"(?i)(sha\d*|md5|commit|checksum|digest|hash|integrity|uuid|guid|etag|revision|order|card|phone|isbn|serial|id|version|base64)\W{0,12}$"
INPUTS = ["length", "changes", "digits", "upper", "hexadecimal", "words", "path", "credential", "other", "quoted",
          "assigned", "issued", "signs", "joints"]


def candidates(docs: DataFrame) -> DataFrame:
    """Every candidate of every whole text, in a row of its own.

    Columns: doc_id, start (characters before it), value, before and after (its
    surroundings). Candidates don't overlap: a value that follows a credential
    word is one candidate, whatever runs it holds. Null and empty texts have
    none; repeated rows repeat theirs.
    """
    text = F.col("text")
    anywhere = f"{SIGNED}|{CANDIDATE}"
    found = F.when(text.rlike(CREDENTIAL_WORD), _placed(text, f"{IN_ADDRESS}|{NAMED}|{anywhere}")).otherwise(_placed(text, anywhere))
    return docs.where("text is not null").select("doc_id", F.explode(found).alias("found")).select("doc_id", "found.*")


def _placed(text: Column, pattern: str) -> Column:
    """All matches of a pattern in a text, as structs of start, value, before and after.

    What stands before a match includes earlier matches: a long name is a match itself.
    """
    gaps = F.split(text, pattern)
    parts = F.zip_with(F.zip_with(gaps, F.regexp_extract_all(text, F.lit(pattern), 0), lambda gap, value: F.struct(
        gap.alias("gap"), value.alias("value"))), F.slice(gaps, 2, F.greatest(F.size(gaps), F.lit(1))), lambda part, after: F.struct(
        part.gap.alias("gap"), part.value.alias("value"), F.left(after, F.lit(AROUND)).alias("after")))
    last = lambda *parts: F.right(F.concat(*parts), F.lit(AROUND))
    row = lambda done, x: F.struct((done.end + F.char_length(x.gap)).alias("start"), x.value.alias("value"),
                                   last(done.tail, x.gap).alias("before"), x.after.alias("after"))
    none = F.struct(F.lit(0).alias("end"), F.lit("").alias("tail"),
                    F.array().cast("array<struct<start:int,value:string,before:string,after:string>>").alias("rows"))
    return F.aggregate(F.filter(parts, lambda x: x.value.isNotNull()), none, lambda done, x: F.struct(
        (done.end + F.char_length(x.gap) + F.char_length(x.value)).alias("end"), last(done.tail, x.gap, x.value).alias("tail"),
        F.array_append(done.rows, row(done, x)).alias("rows")), lambda done: done.rows)


def with_inputs(found: DataFrame) -> DataFrame:
    """Add the forest's inputs to candidates with their surroundings."""
    value, size = F.col("value"), F.char_length("value")
    flag = lambda condition: condition.cast("double")
    share = lambda pattern, of=value: F.regexp_count(of, F.lit(pattern)) / size
    changes = r"(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[0-9])(?=[^0-9])"
    uncovered = F.char_length(F.regexp_replace(F.lower(value), "|".join(DICTIONARY), ""))
    columns: dict[str, Column] = {
        "length": size.cast("double"), "changes": share(changes), "digits": share("[0-9]"), "upper": share("[A-Z]"),
        "hexadecimal": flag(value.rlike("^([0-9a-f]+|[0-9A-F]+)$")), "words": 1 - uncovered / size,
        "path": flag(F.col("before").rlike(r"[/\\.]$") | value.contains("/") | F.col("after").rlike(r"^\.[a-z0-9]{2,4}\b")),
        "credential": flag(F.col("before").rlike(CREDENTIAL)), "other": flag(F.col("before").rlike(OTHER)),
        "quoted": flag(F.col("before").rlike("[\"'`]$")), "assigned": flag(F.col("before").rlike("[=:>]\\s*[\"'`]?$")),
        "issued": flag(value.rlike(ISSUED)), "signs": share(r"[^\p{L}\p{N}_/.,;:\-]"),
        "joints": share(r"[_/.\-]")}
    return found.withColumns(columns)


def made_up_findings(spark: SparkSession, each: int = 300) -> DataFrame:
    """Labelled findings to start from: made-up credentials and look-alikes, cut out of their text as in a scan.
    Columns: start, value, before, after, label."""
    letters = lambda salt: F.regexp_replace(F.base64(F.unhex(F.sha2(F.concat(F.lit(salt), F.col("id").cast("string")), 512))), "=", "")
    digest = lambda salt, bits=256: F.sha2(F.concat(F.lit(salt), F.col("id").cast("string")), bits)
    number = lambda salt, size: F.left(F.regexp_replace(digest(salt, 512), "[a-f]", ""), F.lit(size))
    size = (F.col("id") % 25 + 20).cast("int")
    uuid = F.regexp_replace(F.left(digest("u"), F.lit(32)), "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")
    word = lambda k: F.get(F.array(*map(F.lit, DICTIONARY)), (F.abs(F.hash("id", F.lit(k))) % len(DICTIONARY)))
    name = F.concat_ws("-", word(1), word(2), word(3), F.col("id").cast("string"))
    plain = lambda salt, size: F.left(F.translate(digest(salt, 512), "0123456789", "ghilmnorst"), size)
    short = (F.col("id") % 11 + 2).cast("int")
    sign = F.get(F.array(*map(F.lit, "&!$#%@*?")), (F.col("id") % 8).cast("int"))
    chosen = F.concat(F.initcap(plain("i", short)), number("j", 2), sign, number("k", 1))
    capitals = F.upper(F.translate(digest("l", 512), "0123456789", "GHIJKLMNOP"))
    undigited = F.left(F.regexp_replace(letters("m"), "[0-9]", ""), size)
    joined = lambda sign: F.concat_ws(sign, plain("n", short), word(4), plain("o", short), word(5))
    loose = ["private ", "the key ", "secret ", "token, ", "password is ", "Key: ", "authors "]
    kinds = [
        (['token = "', "api_key: ", "secret='", "Authorization: Bearer ", "password=", "private key ", 'auth_token": "'], digest("a", 256), 1),
        (['token = "', "apikey=", "SECRET_KEY = '", "bearer ", "credentials: "], F.left(digest("b"), F.lit(40)), 1),
        (['key = "', "client_secret=", "AWS_SECRET_ACCESS_KEY=", "password: ", "export ", "connect with "], F.left(letters("c"), size), 1),
        (["", "use ", "const x = '", "login "], F.concat(F.lit("AKIA"), F.upper(F.left(digest("d"), F.lit(16)))), 1),
        (["", "curl -u ", "push to "], F.concat(F.lit("ghp_"), F.left(F.regexp_replace(letters("e"), "[+/]", "x"), F.lit(36))), 1),
        (['password = "', "pwd: ", "passwd=", "DB_PASSWORD='", 'secret": "', "<password>"], chosen, 1),
        (["password: ", "pwd=", 'passwd = "', "<password>"], F.concat(plain("u", short), number("v", 2)), 1),
        (["", "use ", "aws "], F.concat(F.lit("AKIA"), F.left(capitals, F.lit(16))), 1),
        (['key = "', "client_secret=", "", "connect with ", "token: "], undigited, 1),
        (["postgres://admin:", "https://robot:", "amqp://app-user:", "login mysql://root:"], F.concat(chosen, F.lit("@")), 1),
        (["data:image/png;base64,", 'src="data:image/jpeg;base64,', "font/woff2;base64,"], F.concat(*[F.left(letters(salt), F.lit(70)) for salt in "wxy"]), 0),
        (loose, plain("p", short), 0),
        (loose, F.concat(plain("q", short), F.get(F.array(*map(F.lit, ".,;)!?")), (F.col("id") % 6).cast("int"))), 0),
        (loose + ["key = ", 'token": "', "password: "], word(6), 0),
        (["", "the ", "see "], plain("r", size), 0),
        (["", "the ", "\n"], F.upper(plain("t", size)), 0),
        (["", "export ", "call ", "/"], F.upper(joined("_")), 0),
        (["", "set ", "use "], F.upper(F.concat_ws("_", word(7), plain("s", short), word(8))), 0),
        (["", "const ", "call "], F.regexp_replace(F.initcap(joined(" ")), " ", ""), 0),
        (["", "/", "see ", "https://"], joined("/"), 0),
        (["", "the ", "\n"], joined("-"), 0),
        (["", "\n"], F.repeat(F.get(F.array(F.lit("-"), F.lit("_"), F.lit("/")), (F.col("id") % 3).cast("int")), size), 0),
        (["commit ", "sha1: ", "checksum ", "digest=", "revision "], F.left(digest("f"), F.lit(40)), 0),
        (["sha256:", "integrity ", "hash ", 'etag: "'], digest("g"), 0),
        (["id=", "uuid: ", "", "request "], uuid, 0),
        (["", "call ", "card ", "order ", "number "], number("h", 16), 0),
        (["/static/", "images/", "see ", "", 'src="'], name, 0),
        (["token = ", "api_key: ", "key="], F.concat(F.lit("example-"), name), 0),
    ]
    parts = []
    for before, value, label in kinds:
        context = F.get(F.array(*map(F.lit, before)), (F.col("id") % len(before)).cast("int"))
        after = F.get(F.array(F.lit('"'), F.lit(" "), F.lit("\n"), F.lit("")), (F.col("id") % 4).cast("int"))
        made = F.struct(F.char_length(context).alias("start"), F.rtrim(value, F.lit("@")).alias("value"), F.lit(label).alias("label"))
        parts.append(spark.range(0, each, 1, 1).select(made.alias("doc_id"), F.concat(context, value, after).alias("text")))
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.union(part)
    found = candidates(whole).where("start = doc_id.start and value = doc_id.value")
    return found.select("start", "value", "before", "after", "doc_id.label")


def train(findings: DataFrame, trees: int = 30, depth: int = 7) -> PipelineModel:
    """Fit the forest to findings with a ``label``: 1 for a credential, 0 for a false alarm."""
    forest = RandomForestClassifier(featuresCol="inputs", labelCol="label", numTrees=trees, maxDepth=depth, seed=5)
    rows = with_inputs(findings).select("label", *INPUTS)
    return Pipeline(stages=[VectorAssembler(inputCols=INPUTS, outputCol="inputs"), forest]).fit(rows)


def scan(docs: DataFrame, model: PipelineModel | None = None) -> DataFrame:
    """All candidates of all texts with their score. Columns: doc_id, start, value, score, is_secret (score of one half or more)."""
    model = model or train(made_up_findings(docs.sparkSession))
    found = model.transform(with_inputs(candidates(docs)))
    scored = found.withColumn("score", vector_to_array("probability")[1])
    return scored.select("doc_id", "start", "value", "score", (F.col("score") >= 0.5).alias("is_secret"))


def documents_secrets(spark, base: str) -> DataFrame:
    """Scan every document for credentials; false alarms are returned too, marked as such."""
    return scan(spark.read.parquet(f"{base}/documents.parquet"))
