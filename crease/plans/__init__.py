"""The league warehouse's loads, gold builds and reports, composed from operators."""
