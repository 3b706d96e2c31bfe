"""Room-price and seasonal-rate data jobs on Spark.

Two feeds are handled:

* the **price feed**: hotels send their catalogs as ``hotel,room,price;`` text
  payloads, again and again; the jobs split, parse and validate the records and
  keep a keyed table of the latest valid price per hotel and room;
* the **rate topic**: JSON messages ``{"month":M,"rate":R}`` carrying the
  seasonal rate per calendar month; the jobs decode them and keep a keyed table
  of the latest rate per month.

Everything is expressed with DataFrame and Structured Streaming calls, so the
same transforms run on batch tables and on streams.
"""

__all__ = ["session"]
