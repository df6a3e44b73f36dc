"""Writers: verdict topics or folders, the verdict archive and rejects tables."""
