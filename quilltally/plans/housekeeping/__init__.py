"""Store maintenance: data retention, account erasure and storage reclamation."""
