"""cadastre: Spark jobs over a national company registry.

The registry arrives as monthly dumps of headerless ``;``-separated files.
This package lands, parses, cleans and types them, audits each load, joins
sites, companies, partners, tax options and code lists into nested company
documents, and answers lookups and multi-filter searches. Every operation is a
``DataFrame -> DataFrame`` function, so Catalyst plans and Spark distributes
all of the work.
"""

__all__ = ["layouts"]
