"""Jobs and queries: operators composed over the platform's tables.

Every public function here takes ``(spark, root)`` first, where ``root`` is
the folder holding the source tables, and returns a DataFrame.  Jobs also
write their outputs under the session's warehouse (see ``kestrel.session``).
"""
