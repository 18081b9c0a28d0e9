"""loomstar: turn messy periodic workforce spreadsheets into a clean star schema on Spark.

Every job is a DataFrame-to-DataFrame function. Sources read report tables, workbooks and
base64 uploads; operators clean, conform, load and repair; plans compose them into whole
imports that write warehouse tables all-or-nothing; streaming keeps the warehouse current.
"""

__version__ = "0.1.0"
