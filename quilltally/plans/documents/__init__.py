"""Document and page analytics: uploads, image sharing and recognition."""
