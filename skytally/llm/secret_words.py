"""Keyword lists the secret scanner uses to extract features from a candidate, its context and its path."""

# Keywords that indicate credentials, and keywords that indicate other random-looking values.
CREDENTIAL_WORDS = (
    "api_key",
    "apikey",
    "access_key",
    "private_key",
    "secret_key",
    "secret",
    "token",
    "password",
    "passwd",
    "pwd",
    "credential",
    "bearer",
    "auth",
)
CHECKSUM_WORDS = (
    "commit",
    "revision",
    "checksum",
    "digest",
    "hash",
    "md5",
    "sha1",
    "sha256",
    "integrity",
    "etag",
    "id",
)

# Prefixes of well-known service API keys and JSON Web Tokens (JWTs).
KEY_PREFIXES = (
    "AKIA",
    "ASIA",
    "AIza",
    "ghp_",
    "gho_",
    "glpat-",
    "hf_",
    "npm_",
    "sk-",
    "sk_live_",
    "xoxb-",
    "eyJ",
)

# Path substrings that indicate sample data, configuration files and generated files.
SAMPLE_WORDS = ("example", "sample", "dummy", "fake", "fixture", "mock", "test")
CONFIG_PATHS = (".env", "config", "credentials", "deploy", "settings")
GENERATED_PATHS = (".lock", ".min.js", ".svg", ".sum", "vendor")

# Words that are common in identifiers and placeholders but rare in random keys.
DICTIONARY = tuple("""
    access account add admin and api app application auth base bearer build cache change check class client code com
    config connection content context create current data database default delete demo dev dummy enter env error event
    example factory fake false field file for format from function get handler header here home host http index info
    input insert item key lib list load local log login main manager message method mock model module name new none
    not null number object option org output page pass password path placeholder private process prod project provider
    public read redacted replace request required resource response result sample secret server service session set
    setting source src state store string system test text the this time todo token true type update url user util
    value variable version with write www your
    """.split())
