"""Text corpus preprocessing for language model training.

* Filtering: ``quality``, ``url_filter``, ``secret_scan`` and ``decontamination``.
* Deduplication: ``line_dedup``, ``substring_dedup`` and ``jaccard_join``.
* Search: ``pivot_search``.
* Output formatting: ``packing`` and ``chat``.
* ``jobs``: applies these steps to whole tables; also runnable with ``python -m weatherframe.llm``.

Documents are rows with a long ``doc_id`` and a string ``text``. A step that adds columns overwrites
existing columns of the same name and preserves all others. The rest of the library does not
depend on this package.
"""
