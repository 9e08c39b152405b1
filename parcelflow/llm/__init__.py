"""Preparing a text corpus for language-model training: filters, deduplication, packing, sharding.

Every operator takes and returns DataFrames; ``queries`` applies each to the
stored ``documents``, ``pages`` and ``benchmark`` tables. Nothing outside this
package imports it.
"""
